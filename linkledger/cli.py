"""Command-line entry point for the file job, for ``spark-submit``:

    spark-submit --py-files linkledger.zip linkledger/cli.py \\
        drugs.csv clinical_trials.csv pubmed.csv pubmed.json out/

writes ``out/publication`` (the dated edge list) and ``out/top_journals``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from linkledger.plans.jobs import run_mention_job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkledger",
                                     description="Drug-journal mention job")
    parser.add_argument("drugs", help="dictionary CSV (atccode, drug)")
    parser.add_argument("clinical_trials",
                        help="trials CSV (id, scientific_title, date, journal)")
    parser.add_argument("pubmed_csv", help="articles CSV (id, title, date, journal)")
    parser.add_argument("pubmed_json", help="articles as JSON array files")
    parser.add_argument("output", help="root folder for publication/ and top_journals/")
    parser.add_argument("--single-file", action="store_true",
                        help="write each output as one part file")
    parser.add_argument("--multiline-csv", action="store_true",
                        help="allow quoted CSV fields that span lines")
    parser.add_argument("--strict-json", action="store_true",
                        help="fail on a malformed JSON file instead of reading it "
                             "as one empty record")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("linkledger-mentions").getOrCreate()
    csv_options = {"multiLine": True} if args.multiline_csv else None
    json_options = {"mode": "FAILFAST"} if args.strict_json else None
    run_mention_job(spark, args.drugs, args.clinical_trials, args.pubmed_csv,
                    args.pubmed_json, args.output, args.single_file, csv_options,
                    json_options)


if __name__ == "__main__":
    main()
