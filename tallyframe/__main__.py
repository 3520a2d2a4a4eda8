"""Command line for the file-to-file jobs.

    spark-submit --py-files tallyframe.zip tallyframe/__main__.py <job> <input> [<second input>] <output>
    python -m tallyframe --local 8 <job> <input> [<second input>] <output>

Operational jobs: ``ingest_quotes <raw files> <table> <quarantine>``,
``merge_quotes <base quotes> <raw files> <table root>``,
``stream_quote_files <landing> <base quotes> <table root> <quarantine> <checkpoint>``,
``classify_patents <patents> <output>`` and ``predict_purchases <transactions> <output>``.

Inputs are Parquet tables (paths ending in ``.parquet``) or raw text files or
folders in the raw delimited layouts (see ``tallyframe.sources.text.LAYOUTS``). Text outputs fail when the output
location exists, except customer_spend, which replaces it.
"""

from __future__ import annotations

import argparse

from tallyframe.plans import customers, patents, staff, stocks, text
from tallyframe.session import job_session, local_session

# Job name -> (function, number of inputs).
JOBS = {
    "volume_by_symbol": (stocks.write_volume_by_symbol, 1),
    "monthly_high_above_volume": (stocks.write_monthly_high_above_volume, 1),
    "volume_subtotals": (stocks.write_volume_subtotals, 1),
    "volume_subtotals_routed": (stocks.write_volume_subtotals_routed, 1),
    "monthly_high": (stocks.write_monthly_high, 1),
    "patents_per_year": (patents.write_patents_per_year, 1),
    "patent_class_titles": (patents.write_patent_class_titles, 2),
    "patent_assignee_names": (patents.write_patent_assignee_names, 2),
    "employee_departments": (staff.write_employee_departments, 2),
    "customer_spend": (customers.write_customer_spend, 2),
    "word_counts": (text.write_word_counts, 1),
    "word_counts_by_length_band": (text.write_word_counts_by_length_band, 1),
    "word_length_histogram": (text.write_word_length_histogram, 1),
}


def _drops(spark, path):
    from tallyframe.plans.quote_ingest import read_raw_quote_files

    return spark.read.parquet(path) if path.rstrip("/").endswith(".parquet") else read_raw_quote_files(spark, path)


def ingest_quotes(spark, drops_path, table_path, quarantine_path):
    """Append valid lines of new raw quote files to a month-partitioned table;
    bad lines go to the quarantine table."""
    from tallyframe.plans.quote_ingest import ingest_quote_files

    ingest_quote_files(spark, _drops(spark, drops_path), table_path, quarantine_path)


def merge_quotes(spark, base_quotes_path, drops_path, table_root):
    """Merge valid raw quote lines into the daily quote table kept under table_root."""
    from tallyframe.plans.quote_ingest import upsert_quote_table

    upsert_quote_table(spark, spark.read.parquet(base_quotes_path), _drops(spark, drops_path), table_root)


def stream_quote_files(spark, landing, base_quotes_path, table_root, quarantine, checkpoint):
    """Keep ingesting raw quote files as they land (runs until stopped)."""
    from tallyframe.streaming.jobs import start_quote_file_ingest

    start_quote_file_ingest(spark, landing, base_quotes_path, table_root, quarantine, checkpoint,
                            available_now=False).awaitTermination()


def classify_patents(spark, patents_path, output_path):
    """Train the category classifier, write predictions and the held-out accuracy."""
    from tallyframe.plans.learning import write_patent_category_predictions

    result = write_patent_category_predictions(spark, patents_path, output_path)
    print(f"held-out accuracy {result.test_accuracy:.4f} on {result.n_test} patents")


def predict_purchases(spark, txns_path, output_path):
    """Write each customer id's chance of buying next month, and the error on the last known month."""
    from tallyframe.plans.purchases import write_purchase_predictions

    result = write_purchase_predictions(spark, txns_path, output_path)
    if result.n_tested:
        print(f"squared error {result.error:.4f} in {result.month} ({result.error_of_share:.4f} for one chance for all {result.n_tested} ids)")


# Operational jobs: name -> (function, number of paths).
OPERATIONS = {
    "ingest_quotes": (ingest_quotes, 3),
    "merge_quotes": (merge_quotes, 3),
    "stream_quote_files": (stream_quote_files, 5),
    "classify_patents": (classify_patents, 2),
    "predict_purchases": (predict_purchases, 2),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS) + sorted(OPERATIONS))
    parser.add_argument("paths", nargs="+", help="input location(s), then the output location(s)")
    parser.add_argument("--local", type=int, default=0, metavar="CORES",
                        help="run on this many local cores instead of the cluster configured by spark-submit")
    args = parser.parse_args(argv)
    if args.job in OPERATIONS:
        fn, n_paths = OPERATIONS[args.job]
        if len(args.paths) != n_paths:
            parser.error(f"{args.job} takes {n_paths} paths")
    else:
        fn, n_inputs = JOBS[args.job]
        if len(args.paths) != n_inputs + 1:
            parser.error(f"{args.job} takes {n_inputs} input(s) and one output")
    spark = local_session(cores=args.local, shuffle_partitions=args.local) if args.local else job_session(args.job)
    fn(spark, *args.paths)


if __name__ == "__main__":
    main()
