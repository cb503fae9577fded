"""Tests for the command-line interface: help output and topic URI parsing."""

import inspect

import pytest

from tastemill import cli
from tastemill.sources import tables
from tastemill.sources.topics import FileTopic, KafkaTopic
from tests.shops import write_table


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_help_lists_all_required_arguments(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--store", "unused", command, "--help"])
    usage = capsys.readouterr().out
    parameters = inspect.signature(cli.COMMANDS[command]).parameters.values()
    assert all(
        p.name in usage
        for p in parameters
        if p.default is p.empty and p.name not in ("store", "kind")
    )


def test_parses_topic_uris():
    assert cli.topic(
        "kafka://a:9092,b:9092/log?startingOffsets=earliest"
    ) == KafkaTopic("a:9092,b:9092", "log", {"startingOffsets": "earliest"})
    assert cli.topic("hdfs://cluster/log") == FileTopic("hdfs://cluster/log")
