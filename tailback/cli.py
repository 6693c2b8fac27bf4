"""Ingest and analyse live road-traffic feeds."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time
from pathlib import Path

from pyspark.sql import DataFrame

from tailback.jobs import all_jobs
from tailback.operators.latest import current
from tailback.plans.dashboard import break_down, search, summarize_jams
from tailback.plans.keyed_tables import provision
from tailback.plans.selection import SettingsError
from tailback.records import JAM, KINDS, RecordKind
from tailback.session import build_session
from tailback.sinks.connectors import (
    cassandra_table,
    elasticsearch_history,
    kafka_topic,
)
from tailback.sinks.fan_out import RetryPolicy
from tailback.sinks.stores import FlowStores, open_stores
from tailback.sources.streams import file_stream, kafka_stream
from tailback.sources.tables import HISTORY, MESSAGES, REGIONS, SNAPSHOTS
from tailback.streaming.consumer import consume
from tailback.streaming.producer import Producer, open_topics

logger = logging.getLogger(__name__)

_KIND_BY_TOPIC = {kind.topic: kind for kind in KINDS}


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in sorted(all_jobs().items()):
        print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")


def _write_or_show(
    result: DataFrame, options: argparse.Namespace, num_rows: int = 20
) -> None:
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(num_rows, truncate=False)


def _run(options: argparse.Namespace) -> None:
    """Run one job over a folder of traffic tables."""
    job = all_jobs()[options.job]
    job_options = {
        "out_dir": options.out,
        "cutoff": options.cutoff,
        "settings": options.settings,
    }
    job_kwargs = {
        name: value for name, value in job_options.items() if value is not None
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{options.job} has no use for: {', '.join(sorted(unsupported))}"
        )
    _write_or_show(job(build_session(), options.data, **job_kwargs), options)


def _search(options: argparse.Namespace) -> None:
    """Find the latest current incidents or jams that match the given filters."""
    kind = _KIND_BY_TOPIC[options.kind]
    history = HISTORY[kind].read(build_session(), options.data)
    columns = [column for column in kind.value_columns if column != "pub_millis"]
    date_range = (options.since, options.before)
    hits = search(
        history, dict(options.equal), options.street, date_range, columns, options.limit
    )
    _write_or_show(hits, options, options.limit)


def _summarize(options: argparse.Namespace) -> None:
    """Aggregate the current incidents or jams by the given columns."""
    kind = _KIND_BY_TOPIC[options.kind]
    records = current(
        HISTORY[kind].read(build_session(), options.data), *kind.value_columns
    )
    _write_or_show(
        (summarize_jams if kind == JAM else break_down)(records, options.by), options
    )


def _provision(options: argparse.Namespace) -> None:
    """Create missing stores and register the keyed tables in the SQL catalog."""
    provision(build_session(), options.namespace, options.stores, options.restore)


def _produce(options: argparse.Namespace) -> None:
    """Publish saved feed responses as keyed messages."""
    spark = build_session()
    if options.kafka:
        topics = {kind: kafka_topic(options.kafka, kind) for kind in KINDS}
    else:
        topics = open_topics(spark, options.topics)
    catalog = options.regions and spark.read.schema(REGIONS.schema).parquet(
        options.regions
    )
    snapshots = file_stream(spark, options.snapshots, SNAPSHOTS.schema)
    Producer(spark, options.state, topics, catalog).follow(snapshots, options.every)


def _consume(options: argparse.Namespace) -> None:
    """Stream both topics into their history stores and keyed tables."""
    spark = build_session()

    def read_stream(kind: RecordKind) -> DataFrame:
        if options.kafka:
            return kafka_stream(spark, options.kafka, [kind.topic])
        if options.topics:
            return open_topics(spark, options.topics)[kind].stream()
        return file_stream(spark, options.log, MESSAGES.schema)

    def build_stores(kind: RecordKind) -> FlowStores:
        stores = open_stores(spark, options.stores, kind)
        if options.elasticsearch:
            index = elasticsearch_history(
                options.elasticsearch, f"traffic-{kind.topic}", kind
            )
            stores = replace(stores, history=index)
        if options.cassandra:
            stores = replace(stores, keyed=cassandra_table(options.cassandra, kind))
        return stores

    stores = {kind: build_stores(kind) for kind in KINDS}
    retry_policy = RetryPolicy(skip_failed=options.skip_failed)
    consume(read_stream, stores, options.checkpoints, options.every, retry_policy)


def _parse_utc_midnight(day: str) -> datetime:
    return datetime.combine(date.fromisoformat(day), time.min, UTC)


def _load_settings(given: str) -> object:
    """Load settings from an inline JSON string or a path to a JSON file."""
    try:
        is_inline = given.lstrip().startswith(("[", "{"))
        return json.loads(
            given if is_inline else Path(given).read_text(encoding="utf-8")
        )
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tailback", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    def add_query_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, action)
        subparser.add_argument(
            "--data", required=True, help="folder of input tables or of stores"
        )
        subparser.add_argument(
            "--result", help="new folder for the result; else its top is shown"
        )
        return subparser

    interval_help = "keep running and look for input this often, such as '15 seconds'"
    add_command("list", _list_jobs)

    run_parser = add_query_command("run", _run)
    run_parser.add_argument(
        "job", choices=sorted(all_jobs()), metavar="job", help="see 'tailback list'"
    )
    run_parser.add_argument(
        "--out", help="folder for the tables, models and progress that the job keeps"
    )
    run_parser.add_argument(
        "--cutoff",
        type=_parse_utc_midnight,
        help="UTC date up to which to train or to expire",
    )
    run_parser.add_argument(
        "--settings", type=_load_settings, help="searches or panels, as JSON or a file"
    )

    search_parser = add_query_command("search", _search)
    search_parser.add_argument("kind", choices=_KIND_BY_TOPIC)
    search_parser.add_argument(
        "--equal", nargs=2, action="append", default=[], metavar=("COLUMN", "VALUE")
    )
    search_parser.add_argument(
        "--street", help="part of the street's name, in any case"
    )
    search_parser.add_argument(
        "--since", type=_parse_utc_midnight, help="first UTC date of publication"
    )
    search_parser.add_argument(
        "--before", type=_parse_utc_midnight, help="UTC date after the last one"
    )
    search_parser.add_argument(
        "--limit", type=int, default=100, help="number of records to return"
    )

    summarize_parser = add_query_command("summarize", _summarize)
    summarize_parser.add_argument("kind", choices=_KIND_BY_TOPIC)
    summarize_parser.add_argument("--by", nargs="+", required=True, metavar="COLUMN")

    provision_parser = add_command("provision", _provision)
    provision_parser.add_argument(
        "--namespace", required=True, help="catalog namespace of the keyed tables"
    )
    provision_parser.add_argument(
        "--stores", required=True, help="folder of the stores"
    )
    provision_parser.add_argument(
        "--restore", metavar="DATA", help="fill new tables from this data folder"
    )

    produce_parser = add_command("produce", _produce)
    produce_parser.add_argument(
        "--snapshots", required=True, help="folder in which responses are saved"
    )
    produce_parser.add_argument(
        "--regions", help="Parquet file or folder of the region catalog"
    )
    produce_parser.add_argument(
        "--state", required=True, help="folder for progress and receipts"
    )
    sink_group = produce_parser.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--topics", help="folder in which to keep the topics")
    sink_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    produce_parser.add_argument("--every", metavar="INTERVAL", help=interval_help)

    consume_parser = add_command("consume", _consume)
    source_group = consume_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--topics", help="folder of the producer's topics")
    source_group.add_argument("--log", help="folder of a stored message log")
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    consume_parser.add_argument("--stores", required=True, help="folder of the stores")
    consume_parser.add_argument(
        "--checkpoints", required=True, help="folder for progress"
    )
    consume_parser.add_argument(
        "--elasticsearch", metavar="NODES", help="keep the histories there"
    )
    consume_parser.add_argument(
        "--cassandra", metavar="KEYSPACE", help="keep the keyed tables there"
    )
    consume_parser.add_argument(
        "--skip-failed", action="store_true", help="go on if a store stays down"
    )
    consume_parser.add_argument("--every", metavar="INTERVAL", help=interval_help)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.action is _consume and options.cassandra and options.topics:
        parser.error(
            "--cassandra orders writes by offset, so it needs --kafka or --log"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tailback").setLevel(logging.INFO)
    try:
        options.action(options)
    except SettingsError as error:
        parser.error(str(error))
    except KeyboardInterrupt:
        logger.info("interrupted; finished batches are saved")
        raise SystemExit(130) from None
