"""Command-line entry point for the long-running stream jobs.

    python -m clicktide.streaming top-ads --servers host:9092 --topic ad_log \\
        --checkpoint /shared/cp/top_ads --output /shared/top_ads --quarantine /shared/bad

Click jobs and ``record-word-count`` read a topic: from ``--servers``, or from ``--landing``, a
folder of Parquet files in the topic connector layout.  The other word jobs read lines: from
``--socket host:port``, or from text files in ``--landing``.  ``receiver-word-count`` reads the line
files that receiving code drops into ``--landing``, and ``queue-count`` the datasets queued there.
``--available-now`` processes what is there and stops; ``--print`` also shows the first ten result
rows of each batch.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from clicktide.functions.text import SPACE
from clicktide.session import build_session
from clicktide.sources.linefeed import LineFeedSource
from clicktide.sources.lines import read_line_files, read_socket
from clicktide.sources.queue import read_queue
from clicktide.sources.topics import read_topic, read_topic_files
from clicktide.streaming import clicks, words
from clicktide.streaming.common import PRINT_ROWS, drain

TOPIC_JOBS = ("top-ads", "click-trend", "click-windows", "ingest", "tail", "clicks-per-ad",
              "record-word-count")
LINE_JOBS = ("word-count", "sorted-word-count", "running-word-count", "sliding-word-count")
JOBS = (*TOPIC_JOBS, *LINE_JOBS, "receiver-word-count", "queue-count")


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m clicktide.streaming")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--topic", default="ad_log")
    parser.add_argument("--socket", help="host:port that sends lines")
    parser.add_argument("--landing", help="folder to read when there is no server")
    parser.add_argument("--separator", default=SPACE, help="what separates words in a line")
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--quarantine", help="folder for invalid records")
    parser.add_argument("--store", help="folder for open panes (trend and sliding jobs)")
    parser.add_argument("--available-now", action="store_true")
    parser.add_argument("--print", action="store_true", help="show the first results of each batch")
    args = parser.parse_args(argv)
    server = args.servers if args.job in TOPIC_JOBS else args.job in LINE_JOBS and args.socket
    if not server and not args.landing:
        parser.error("give --landing, or the server that the job reads from")
    return args


def read_input(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.job == "queue-count":
        return read_queue(spark, args.landing)
    if args.job == "receiver-word-count":
        spark.dataSource.register(LineFeedSource)
        return spark.readStream.format("linefeed").option("path", args.landing).load()
    if args.job in LINE_JOBS:
        if args.socket:
            host, port = args.socket.rsplit(":", 1)
            return read_socket(spark, host, int(port))
        return read_line_files(spark, args.landing)
    if args.servers:
        return read_topic(spark, args.servers, args.topic, args.starting_offsets,
                          group_id_prefix=f"clicktide-{args.job}")
    return read_topic_files(spark, args.landing)


def start_job(rows: DataFrame, args: argparse.Namespace, trigger: dict | None) -> list:
    """Start the chosen job on its input and return its queries."""
    out, checkpoint = args.output.rstrip("/"), args.checkpoint.rstrip("/")
    quarantine = args.quarantine or f"{out}_quarantine"
    store = args.store or f"{checkpoint}/panes"
    if args.job == "top-ads":
        return clicks.start_top_ads(rows, out, quarantine, checkpoint, trigger=trigger)
    if args.job in ("click-trend", "click-windows"):
        windows = f"{out}/windows" if args.job == "click-windows" else None
        return [clicks.start_click_trend(rows, store, f"{out}/snapshot", quarantine, checkpoint,
                                         windows_path=windows, trigger=trigger)]
    if args.job == "ingest":
        return [clicks.start_click_ingest(rows, out, quarantine, checkpoint, trigger=trigger)]
    if args.job == "tail":
        return [clicks.start_click_tail(rows, out, checkpoint, trigger=trigger)]
    if args.job == "clicks-per-ad":
        return [clicks.start_custom_state(rows, out, checkpoint, trigger=trigger)]
    if args.job == "queue-count":
        return [words.start_queue_value_count(rows, out, checkpoint, trigger=trigger)]
    if args.job == "running-word-count":
        return [words.start_running_word_count(rows, out, checkpoint, args.separator, trigger)]
    if args.job == "sliding-word-count":
        return [words.start_sliding_word_count(rows, store, out, checkpoint, args.separator,
                                               trigger=trigger)]
    lines = words.record_lines(rows) if args.job == "record-word-count" else rows
    return [words.start_batch_word_count(lines, out, checkpoint, args.separator,
                                         sort=args.job == "sorted-word-count", trigger=trigger)]


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = build_session(app_name=f"clicktide-{args.job}")
    trigger = {"availableNow": True} if args.available_now else None
    spark.conf.set(PRINT_ROWS, "10" if args.print else "0")
    queries = start_job(read_input(spark, args), args, trigger)
    if args.available_now:
        drain(*queries)
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
