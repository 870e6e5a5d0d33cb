"""Command line: ``python -m delaywatch <command> ...`` (run under spark-submit
or with a local Spark installation).

Commands:

* ``report``  -- one batch report chosen by query number and window size,
  written as a text report file (query 1 = borough delay, 2 = top reasons,
  3 = top companies; sizes 24, 168, 720 for query 1 and 24, 168 otherwise).
* ``persist`` -- decode all drop-file lines once into a day-partitioned
  ``bus_log`` table plus a quarantine of rejected lines.
* ``reports`` -- all reports at every window size from one reading.
* ``stream``  -- a streaming report over a drop folder or the Kafka topic.
* ``stop``    -- stop the continuous streams of a run folder once their
  micro-batch is written.
"""

from __future__ import annotations

import argparse
import sys

from delaywatch.plans.all_reports import write_all_reports
from delaywatch.plans.cleaning import persist_bus_log, reject_counts
from delaywatch.plans.select import UnsupportedReport, run_selected_report, supported_pair
from delaywatch.session import build_session
from delaywatch.sources.topic import TOPIC
from delaywatch.streaming.files import file_report
from delaywatch.streaming.selected import REPORTS, run_selected_stream
from delaywatch.streaming.stopping import request_stop


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="delaywatch")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="run one batch report")
    rep.add_argument("--tables", required=True, help="folder with report_lines.parquet")
    rep.add_argument("--out", required=True, help="folder for the report file")
    rep.add_argument("--query", type=int, default=1)
    rep.add_argument("--hours", type=int, default=24)

    every = sub.add_parser("reports", help="write all reports at every window size")
    every.add_argument("--tables", required=True)
    every.add_argument("--out", required=True)

    end = sub.add_parser("stop", help="stop the continuous streams of a run folder")
    end.add_argument("--run-dir", required=True)

    per = sub.add_parser("persist", help="decode drop-file lines into bus_log and quarantine")
    per.add_argument("--tables", required=True)
    per.add_argument("--out", required=True)

    st = sub.add_parser("stream", help="run a streaming report over the available input, or until stopped")
    st.add_argument("--query", type=int, default=1)
    st.add_argument("--hours", type=int, default=24)
    st.add_argument("--run-dir", required=True, help="checkpoint and output folder (reuse it to resume)")
    src = st.add_mutually_exclusive_group(required=True)
    src.add_argument("--drop-dir", help="folder that receives drop files")
    src.add_argument("--kafka", help="bootstrap servers of the report topic")

    st.add_argument("--topic", default=TOPIC, help="name of the report topic")
    st.add_argument("--max-offsets", type=int, help="most records of the topic in a micro-batch")
    st.add_argument("--continuous", action="store_true", help="go on with new input until stopped")

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "report":
        try:
            rows = run_selected_report(spark, args.tables, args.query, args.hours, output_dir=args.out)
        except UnsupportedReport as e:
            print(e, file=sys.stderr)
            return 2
        print(f"wrote {rows.count()} rows")
    elif args.command == "persist":
        table = persist_bus_log(spark, args.tables, output_dir=args.out)
        print(f"decoded {table.count()} lines")
        for row in reject_counts(spark.read.parquet(f"{args.out}/quarantine")).collect():
            print(f"rejected {row['count']} lines: {row['reject_reason']}")
    elif args.command == "reports":
        print(f"wrote {write_all_reports(spark, args.tables, args.out).count()} lines")
    elif args.command == "stop":
        print(f"asked {request_stop(spark, args.run_dir)} streams to stop")
    else:
        try:
            if args.drop_dir:
                query, hours = supported_pair(args.query, args.hours)
                rows = file_report(spark, args.drop_dir, REPORTS[query], hours, args.run_dir, available_now=not args.continuous)
            else:
                rows = run_selected_stream(spark, None, args.query, args.hours, args.topic, args.run_dir, args.kafka,
                                           args.max_offsets, until_stopped=args.continuous)
        except UnsupportedReport as e:
            print(e, file=sys.stderr)
            return 2
        print(f"{rows.count()} rows emitted so far")
    return 0


if __name__ == "__main__":
    sys.exit(main())
