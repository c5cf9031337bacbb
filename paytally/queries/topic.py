"""Queries on topic messages, plus simulations of the batch jobs that ingest them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length

from paytally.functions.times import is_before
from paytally.operators import messages
from paytally.operators.days import DayRange
from paytally.operators.rows import filter_rejected
from paytally.operators.staging import compute_control_totals, select_landed_messages
from paytally.plans.topic import (
    Targets,
    land_new_messages,
    land_topic,
    replay_quarantine,
    run_topic_to_mart,
)
from paytally.queries.defaults import FIRST_RUN, MART_DAYS
from paytally.queries.dollars import TRANSACTION_FIELDS
from paytally.queries.mart import MART_OF_RANGE_SQL
from paytally.schemas import MART_SCHEMA, MESSAGE_KEY
from paytally.sources.inputs import Inputs
from paytally.sources.topic import TopicSnapshot, highest_offsets, up_to
from paytally.storage.warehouse import Warehouse


def _read_validated_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.validate_messages(Inputs(spark, folder).messages())


def message_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the envelope of each parseable message, including its object type and send time."""
    return messages.parse_envelopes(Inputs(spark, folder).messages())


# SQL templates that parse the JSON text or payload field passed to format().
_OBJECT = (
    "CASE WHEN json_valid({0}) THEN if(json_type({0}) = 'OBJECT', {0}::JSON, NULL) END"
)
_TIME = r"""if(
    regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
        AND ({0}) >= '0001',
    TRY_CAST(left({0}, 23) AS TIMESTAMP), NULL
)"""
_TEXT = "if(length(p->>'{0}') <= {1}, p->>'{0}', NULL) AS {0}"
_INTEGER = (
    "if(json_type(p->'{0}') LIKE '%BIGINT', TRY_CAST(p->>'{0}' AS BIGINT), NULL) AS {0}"
)
# DuckDB parses fractional JSON numbers as doubles, so extract the digits from the raw text.
_DECIMAL = r"""TRY_CAST(
    CASE json_type(p->'{0}')
        WHEN 'VARCHAR' THEN NULL
        WHEN 'DOUBLE' THEN regexp_extract(as_written, '"{0}"\s*:\s*([-+.\deE]+)', 1)
        ELSE p->>'{0}' END
    AS DECIMAL({1}, 2)
)"""

_ENVELOPED_SQL = f"""
    SELECT *, {_OBJECT.format("text")} AS e
    FROM (SELECT *, TRY(decode(msg_value)) AS text FROM topic_messages)
"""

MESSAGE_ENVELOPES_SQL = f"""
    SELECT msg_partition, msg_offset, msg_time,
        e->>'object_id' AS object_id, e->>'object_type' AS object_type,
        {_TIME.format("e->>'sent_dttm'")} AS sent_dttm, (e->>'payload') IS NOT NULL AS has_payload
    FROM ({_ENVELOPED_SQL}) WHERE e IS NOT NULL
"""

_UNREADABLE = {
    kind: " OR ".join(
        f"({name} IS NULL AND (p->>'{name}') IS NOT NULL)" for name in schema.names
    )
    for kind, schema in messages.PAYLOAD_SCHEMAS.items()
}

CHECKED_MESSAGES_SQL = f"""
    SELECT msg_partition, msg_offset, msg_time, msg_value, e->>'object_type' AS kind,
        {_TEXT.format("operation_id", 36)},
        {_INTEGER.format("account_number_from")}, {_INTEGER.format("account_number_to")},
        {_TEXT.format("currency_code", 3)}, {_TEXT.format("currency_code_with", 3)},
        {_TEXT.format("country", 128)}, {_TEXT.format("status", 32)},
        {_TEXT.format("transaction_type", 32)},
        {_DECIMAL.format("amount", 18)} AS amount,
        {_DECIMAL.format("currency_with_div", 5)} AS currency_with_div,
        {_TIME.format("p->>'transaction_dt'")} AS transaction_dt,
        {_TIME.format("p->>'date_update'")} AS date_update,
        CASE WHEN e IS NULL THEN 'bad_envelope'
            WHEN kind IS NULL OR kind NOT IN ('TRANSACTION', 'CURRENCY') THEN 'unknown_type'
            WHEN p IS NULL THEN 'bad_payload'
            WHEN if(
                kind = 'CURRENCY', p->>'date_update', (p->>'operation_id') || (p->>'transaction_dt')
            ) IS NULL THEN 'missing_key'
            WHEN if(kind = 'CURRENCY', {_UNREADABLE["CURRENCY"]}, {_UNREADABLE["TRANSACTION"]})
                THEN 'bad_field' END AS reason
    FROM (
        SELECT *, {_OBJECT.format("(e->>'payload')")} AS p,
            if(json_type(e->'payload') = 'VARCHAR', e->>'payload', text) AS as_written
        FROM ({_ENVELOPED_SQL})
    )
"""


def message_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid transaction messages into typed staging rows."""
    return messages.select_valid_transactions(
        _read_validated_messages(spark, folder)
    ).drop("msg_time")


MESSAGE_TRANSACTIONS_SQL = f"""
    SELECT msg_partition, msg_offset, {TRANSACTION_FIELDS}
    FROM ({CHECKED_MESSAGES_SQL}) WHERE kind = 'TRANSACTION' AND reason IS NULL
"""


def message_transactions_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per transaction message, with nulls for fields that fail to parse."""
    return messages.select_transactions_lenient(
        _read_validated_messages(spark, folder)
    ).drop("msg_time")


MESSAGE_TRANSACTIONS_LENIENT_SQL = f"""
    SELECT msg_partition, msg_offset, {TRANSACTION_FIELDS}
    FROM ({CHECKED_MESSAGES_SQL}) WHERE kind = 'TRANSACTION'
"""


def message_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid rate messages into typed staging rows."""
    return messages.parse_rate_messages(Inputs(spark, folder).messages()).drop(
        "msg_time"
    )


RATE_DELIVERIES_SQL = f"""
    SELECT msg_time, msg_partition, msg_offset, date_update, currency_code, currency_code_with,
        currency_with_div AS currency_code_div
    FROM ({CHECKED_MESSAGES_SQL}) WHERE kind = 'CURRENCY' AND reason IS NULL
"""

MESSAGE_CURRENCIES_SQL = f"SELECT * EXCLUDE (msg_time) FROM ({RATE_DELIVERIES_SQL})"


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid messages as raw bytes and return their key, size and rejection reason."""
    table = Warehouse.scratch(spark).rejected_messages
    table.append(filter_rejected(_read_validated_messages(spark, folder)), "all")
    size_bytes = octet_length("msg_value").cast("long").alias("value_bytes")
    return table.read().select(*MESSAGE_KEY, size_bytes, "reason")


MESSAGE_QUARANTINE_SQL = f"""
    SELECT msg_partition, msg_offset, octet_length(msg_value) AS value_bytes, reason
    FROM ({CHECKED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""


def topic_batch_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the full topic and return control totals per staging table, day and currency."""
    warehouse = Warehouse.scratch(spark)
    land_topic(
        TopicSnapshot(Inputs(spark, folder).messages()),
        Targets.unconstrained(warehouse),
    )
    staged_dfs = warehouse.transactions.read(), warehouse.currencies.read()
    return compute_control_totals(*staged_dfs, "currency_code")


LANDED_MESSAGES_SQL = f"""
    SELECT msg_partition, msg_offset,
        if(kind = 'CURRENCY', 'currencies', 'transactions') AS table_name,
        if(kind = 'CURRENCY', NULL, m.operation_id) AS operation_id, currency_code,
        if(kind = 'CURRENCY', currency_with_div, amount) AS figure,
        if(kind = 'CURRENCY', date_update, transaction_dt) AS event_time
    FROM ({CHECKED_MESSAGES_SQL}) m WHERE reason IS NULL
"""

TOPIC_BATCH_LANDING_SQL = f"""
    SELECT table_name, event_time::DATE AS row_date, currency_code, count(*) AS row_count,
        sum(figure) AS value_sum, min(event_time) AS first_time, max(event_time) AS last_time
    FROM ({LANDED_MESSAGES_SQL}) GROUP BY ALL
"""


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay quarantined messages with their type uppercased and return the newly staged rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.rejected_messages.append(
        filter_rejected(_read_validated_messages(spark, folder)), "all"
    )
    replay_quarantine(
        messages.with_upper_case_type, Targets.unconstrained(warehouse), warehouse
    )
    return select_landed_messages(
        warehouse.transactions.read(), warehouse.currencies.read()
    )


QUARANTINE_REPLAY_SQL = f"""
    WITH repaired AS (
        SELECT msg_partition, msg_offset, msg_time,
            encode(replace(text, to_json(kind), upper(to_json(kind)))) AS msg_value
        FROM (SELECT *, e->>'object_type' AS kind FROM ({_ENVELOPED_SQL})) WHERE kind <> upper(kind)
    )
    SELECT * FROM (WITH topic_messages AS (FROM repaired) {LANDED_MESSAGES_SQL})
"""


def topic_incremental_landing(
    spark: SparkSession, folder: str, first_run: datetime = FIRST_RUN
) -> DataFrame:
    """Return per-partition stats for two ingestion runs; the second resumes from stored offsets."""
    messages_df = Inputs(spark, folder).messages()
    warehouse = Warehouse.scratch(spark)
    first_batch_df = up_to(
        messages_df,
        highest_offsets(messages_df.filter(is_before("msg_time", first_run))),
    )

    def run_ingestion(run_number: int, snapshot_df: DataFrame) -> DataFrame:
        targets = Targets.unconstrained(warehouse)
        report_df = land_new_messages(TopicSnapshot(snapshot_df), targets, warehouse)
        return report_df.select(lit(run_number).alias("run_no"), "*")

    return run_ingestion(1, first_batch_df).unionByName(run_ingestion(2, messages_df))


TOPIC_INCREMENTAL_LANDING_SQL = f"""
    SELECT if(msg_offset <= reached, 1, 2) AS run_no, msg_partition,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS messages_read,
        count(*) FILTER (reason IS NULL AND kind = 'TRANSACTION') AS transactions_landed,
        count(*) FILTER (reason IS NULL AND kind = 'CURRENCY') AS currencies_landed,
        count(reason) AS quarantined
    FROM (
        SELECT *, max(msg_offset) FILTER (msg_time < '{FIRST_RUN}')
            OVER (PARTITION BY msg_partition) AS reached
        FROM ({CHECKED_MESSAGES_SQL})
    )
    GROUP BY 1, 2
"""


def topic_to_mart(
    spark: SparkSession, folder: str, days: DayRange = MART_DAYS
) -> DataFrame:
    """Ingest the topic into staging, enforcing unique rate keys, and return the updated mart."""
    warehouse = Warehouse.scratch(spark)
    run_topic_to_mart(TopicSnapshot(Inputs(spark, folder).messages()), warehouse, days)
    return warehouse.mart.read().select(*MART_SCHEMA.names)


FIRST_RATE_DELIVERIES_SQL = f"""
    SELECT * FROM ({RATE_DELIVERIES_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY date_update, currency_code, currency_code_with
        ORDER BY msg_time, msg_partition, msg_offset
    ) = 1
"""

TOPIC_TO_MART_SQL = f"""
    WITH staged_transactions AS ({MESSAGE_TRANSACTIONS_SQL}),
        staged_currencies AS ({FIRST_RATE_DELIVERIES_SQL})
    {MART_OF_RANGE_SQL}
"""
