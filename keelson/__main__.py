"""Run a job from the command line: ``python -m keelson JOB INPUT OUTPUT``.

INPUT is a folder of Parquet tables (``<name>.parquet``) or, for jobs that
read delivered files, the CSV file or folder; OUTPUT is the folder that
receives the job's result (``result``) and its side outputs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _jobs():
    from keelson.plans import (
        cars, delivery_audit, follower, mileage, order_cleaning, orders, passengers, points, ratings, sales, staff,
    )
    from keelson.sources import schemas

    # Jobs taking (spark, input, output).
    return {
        "customer_order_value": orders.customer_order_value_job,
        "staff_order_sql": staff.staff_order_sql_job,
        "staff_parquet_conversion": staff.staff_parquet_conversion_job,
        "cars_export": cars.cars_export_job,
        "mileage_profile": mileage.mileage_profile_job,
        "mileage_regression": mileage.mileage_regression_job,
        "scientific_functions": points.scientific_functions_job,
        "passenger_survival_tables": passengers.passenger_survival_tables_job,
        "survival_tree": passengers.survival_tree_job,
        "point_clustering": points.point_clustering_job,
        "passenger_folder_merge": passengers.passenger_folder_merge_job,
        "movie_recommendation": ratings.movie_recommendation_job,
        "order_cleaning": order_cleaning.order_cleaning_job,
        "genre_audience": ratings.genre_audience_job,
        "movie_top_picks": ratings.movie_top_picks_job,
        "sales_warehouse": sales.sales_warehouse_job,
        "customer_segments": sales.customer_segments_job,
        "revenue_forecast": sales.revenue_forecast_job,
        "input_audit": delivery_audit.input_audit_job,
        "similar_movies": ratings.similar_movies_job,
        "recommender_tuning": ratings.recommender_tuning_job,
        "survival_model_comparison": passengers.survival_model_comparison_job,
        "steps_to_most_followed": follower.steps_to_most_followed_job,
        "csv_schema_report": schemas.csv_schema_report_job,
        "follower_pagerank": lambda spark, inp, out: follower.follower_rank_order(spark, inp),
        "weak_components": lambda spark, inp, out: follower.weak_components(spark, inp),
        "strong_components": lambda spark, inp, out: follower.strong_components(spark, inp),
    }


def main(argv: list[str] | None = None) -> int:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="python -m keelson", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("input")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"keelson-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.input, args.output)
    result.write.mode("overwrite").parquet(f"{args.output}/result")
    return 0


if __name__ == "__main__":
    sys.exit(main())
