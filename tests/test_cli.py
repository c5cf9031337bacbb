import pytest

from paytally import cli
from paytally.cli.commands import COMMANDS
from paytally.plans.staging import deduplicated_transactions_table
from paytally.plans.statuses import status_table
from paytally.plans.summaries import summary_table
from tests.support.feeds import upload
from tests.support.records import payment_message, rate_message, kafka_record
from tests.support.results import values


@pytest.fixture
def run(spark, warehouse, monkeypatch, capsys):
    """Provide a function that runs a CLI command on the test warehouse and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command, *args):
        warehouse_args = [] if command == "report" else ["--warehouse", warehouse.path]
        cli.main([command, *warehouse_args, *map(str, args)])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"paytally {command}" in capsys.readouterr().out


def test_stream_topic_populates_staging_for_downstream_jobs(run, messages, warehouse):
    message_values = [payment_message(), payment_message(), rate_message()]
    messages.add(
        *[kafka_record(offset, value) for offset, value in enumerate(message_values)]
    )
    run("stream-topic", "--archive", messages.folder)
    for command in ("stream-mart", "stream-statuses", "deduplicate"):
        run(command)
    run("summarize-receivers", "2022-10-01")
    assert values(warehouse.mart.read(), "amount_total") == ["10.00"]
    assert values(status_table(warehouse).read(), "status") == ["done"]
    assert values(deduplicated_transactions_table(warehouse).read(), "copies") == [2]
    assert values(summary_table(warehouse).read(), "row_count") == [2]


def test_invalid_usage_exits_with_error_message(run, monkeypatch):
    monkeypatch.delenv("PAYTALLY_JDBC_URL", raising=False)
    with pytest.raises(SystemExit, match="there is no warehouse"):
        run("update-mart", "2022-10-01")
    run("create-tables")
    with pytest.raises(SystemExit, match="precedes the first day"):
        run("update-mart", "2022-10-02", "2022-10-01")
    with pytest.raises(SystemExit, match="PAYTALLY_JDBC_URL"):
        run("extract-database")
    with pytest.raises(SystemExit, match="needs --partitions"):
        run("land-topic", "--servers", "broker.example:9092")
