"""Queries for planning bucket file loads and validating CSV lines."""

from pyspark.sql import DataFrame, SparkSession

from paytally.operators.files import build_load_plan
from paytally.operators.lines import LINE_SCHEMAS, validate_lines
from paytally.operators.rows import filter_rejected
from paytally.queries.dollars import TRANSACTION_FIELDS
from paytally.sources.inputs import Inputs
from paytally.storage.warehouse import Warehouse


def file_load_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List bucket files with their new-file flag, target table and load order."""
    inputs = Inputs(spark, folder)
    return build_load_plan(inputs.bucket_objects(), inputs.loaded_files())


ROUTE_SQL = """
    CASE WHEN contains(file_name, 'currencies') THEN 'currencies'
        WHEN contains(file_name, 'batch') THEN 'transactions' ELSE 'ignored' END
"""

_LOAD_SEQ_SQL = "coalesce(TRY_CAST(regexp_extract(file_name, '[0-9]+') AS BIGINT), -1)"

FILE_LOAD_PLAN_SQL = f"""
    SELECT * EXCLUDE (due),
        if(due, row_number() OVER (PARTITION BY due ORDER BY load_seq, file_name), NULL)
            AS load_position
    FROM (
        SELECT *, is_new AND route <> 'ignored' AS due
        FROM (
            SELECT file_name, file_name NOT IN (SELECT file_name FROM loaded_files) AS is_new,
                {ROUTE_SQL} AS route, {_LOAD_SEQ_SQL} AS load_seq
            FROM bucket_objects
        )
    )
"""


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid CSV lines and return them with their source file and rejection reason."""
    lines_df = Inputs(spark, folder).bucket_lines()
    table = Warehouse.scratch(spark).rejected_lines
    for route in LINE_SCHEMAS:
        table.append(filter_rejected(validate_lines(lines_df, route)), route)
    return table.read().select("line_id", "file_name", "route", "reason", "line_text")


_CELLS_SQL = f"""
    SELECT *, {ROUTE_SQL} AS route, [nullif(cell, '') FOR cell IN split(line_text, ',')] AS c
    FROM bucket_lines
"""

# SQL templates that parse the CSV field passed to format().
_INTEGER = r"if(regexp_full_match({0}, '-?\d+'), TRY_CAST({0} AS BIGINT), NULL)"
_DECIMAL = r"if(regexp_full_match({0}, '-?\d+(\.\d+)?'), TRY_CAST({0} AS DECIMAL({1}, 2)), NULL)"
_TIME = r"""if(
    regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
        AND {0} >= '0001',
    TRY_CAST(left({0}, 23) AS TIMESTAMP), NULL
)"""
_UUID = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

CHECKED_PAYMENT_LINES_SQL = f"""
    SELECT line_id, file_name, route, line_text, c[1] AS operation_id,
        {_INTEGER.format("c[2]")} AS account_number_from,
        {_INTEGER.format("c[3]")} AS account_number_to,
        c[4] AS currency_code, c[5] AS country, c[6] AS status, c[7] AS transaction_type,
        {_DECIMAL.format("c[8]", 18)} AS amount,
        {_TIME.format("c[9]")} AS transaction_dt,
        CASE WHEN len(c) <> 9 THEN 'field_count'
            WHEN c[1] IS NULL OR c[9] IS NULL THEN 'missing_key'
            WHEN NOT regexp_full_match(c[1], '{_UUID}') OR transaction_dt IS NULL
                OR (c[2] IS NULL) <> (account_number_from IS NULL)
                OR (c[3] IS NULL) <> (account_number_to IS NULL)
                OR (c[8] IS NULL) <> (amount IS NULL) THEN 'bad_value'
            WHEN length(c[4]) > 3 OR length(c[5]) > 128 OR length(c[6]) > 32 OR length(c[7]) > 32
                THEN 'too_long' END AS reason
    FROM ({_CELLS_SQL}) WHERE route = 'transactions'
"""

CHECKED_RATE_LINES_SQL = f"""
    SELECT line_id, file_name, route, line_text,
        {_TIME.format("c[3]")} AS date_update, c[1] AS currency_code, c[2] AS currency_code_with,
        {_DECIMAL.format("c[4]", 5)} AS currency_code_div,
        CASE WHEN len(c) <> 4 THEN 'field_count'
            WHEN c[1] IS NULL OR c[2] IS NULL OR c[3] IS NULL THEN 'missing_key'
            WHEN date_update IS NULL OR (c[4] IS NULL) <> (currency_code_div IS NULL)
                THEN 'bad_value'
            WHEN length(c[1]) > 3 OR length(c[2]) > 3 THEN 'too_long' END AS reason
    FROM ({_CELLS_SQL}) WHERE route = 'currencies'
"""

CHECKED_LINES_SQL = (
    f"({CHECKED_PAYMENT_LINES_SQL}) UNION ALL BY NAME ({CHECKED_RATE_LINES_SQL})"
)

CSV_REJECTS_SQL = f"""
    SELECT line_id, file_name, route, reason, line_text
    FROM ({CHECKED_LINES_SQL}) WHERE reason IS NOT NULL
"""

FILE_TRANSACTIONS_SQL = f"""
    SELECT {TRANSACTION_FIELDS} FROM ({CHECKED_PAYMENT_LINES_SQL}) WHERE reason IS NULL
"""

FILE_RATES_SQL = f"""
    SELECT date_update, currency_code, currency_code_with, currency_code_div
    FROM ({CHECKED_RATE_LINES_SQL}) WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY date_update, currency_code, currency_code_with
        ORDER BY {_LOAD_SEQ_SQL}, file_name, currency_code_div NULLS LAST
    ) = 1
"""
