"""Run any report over a folder of tables and store its result.

    spark-submit --py-files wordmill.zip wordmill/plans/reports.py <report> <tables_dir> <output> [parquet|csv|json]
    python -m wordmill.plans.reports --list

The output folder must not exist.  Reports that keep state (incremental merges,
graph iterations, checkpointed intermediates) write below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordmill.plans import building_blocks, corpus, experiment, incremental, index, lateness, learning, runs, taxi, textmining, tiers

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    # Corpus.
    "term_counts": corpus.term_counts,
    "term_counts_by_collection": corpus.term_counts_by_collection,
    "term_counts_by_tier": corpus.term_counts_by_tier,
    "top_terms_per_collection": corpus.top_terms_per_collection,
    "vocabulary_by_tier": corpus.vocabulary_by_tier,
    "hapax_by_collection": corpus.hapax_by_collection,
    "term_length_histogram": corpus.term_length_histogram,
    "stopword_share_by_collection": corpus.stopword_share_by_collection,
    "lost_non_ascii_words": corpus.lost_non_ascii_words,
    "file_line_stats": corpus.file_line_stats,
    "collection_summary": corpus.collection_summary,
    "late_file_report": corpus.late_file_report,
    "sample_lines_by_collection": corpus.sample_lines_by_collection,
    "duplicate_lines": corpus.duplicate_lines,
    "collection_vocabulary_overlap": corpus.collection_vocabulary_overlap,
    "new_terms_per_day": corpus.new_terms_per_day,
    "spelling_suggestions": corpus.spelling_suggestions,
    # CSV records and the index.
    "parse_csv_documents": index.parse_csv_documents,
    "parse_csv_multiline": index.parse_csv_multiline,
    "prepare_csv_shards": index.prepare_csv_shards,
    "csv_quarantine": index.csv_quarantine,
    "duplicate_doc_ids": index.duplicate_doc_ids,
    "padded_id_variants": index.padded_id_variants,
    "postings_with_tf": index.postings_with_tf,
    "document_frequency": index.document_frequency,
    "longest_posting_lists": index.longest_posting_lists,
    "index_size_by_tier": index.index_size_by_tier,
    "index_parse_loss": index.index_parse_loss,
    "related_documents": index.related_documents,
    # Tiers and the listing.
    "build_raw_tiers": tiers.build_raw_tiers,
    "build_csv_tiers": tiers.build_csv_tiers,
    "tier_sizes": tiers.tier_sizes,
    "tier_experiment": experiment.tier_experiment,
    "shard_listing_check": tiers.shard_listing_check,
    "orphan_objects": tiers.orphan_objects,
    # Taxi trips.
    "taxi_zone_hours": taxi.taxi_zone_hours,
    "taxi_wait_by_zone": taxi.taxi_wait_by_zone,
    # Runs and telemetry.
    "container_shortages": runs.container_shortages,
    "stream_progress_report": lateness.stream_progress_report,
    "latest_step_state": runs.latest_step_state,
    "step_durations": runs.step_durations,
    "step_state_history": runs.step_state_history,
    "step_metrics_report": runs.step_metrics_report,
    "run_cost_by_tier": runs.run_cost_by_tier,
    "cost_per_input_mb": runs.cost_per_input_mb,
    "scaling_by_tier": runs.scaling_by_tier,
    "tier_speed_ratios": runs.tier_speed_ratios,
    "slow_step_outliers": runs.slow_step_outliers,
    "failure_summary": runs.failure_summary,
    "queue_wait_by_cluster": runs.queue_wait_by_cluster,
    "approx_duration_percentiles": runs.approx_duration_percentiles,
    "step_throughput": runs.step_throughput,
    "overlapping_steps": runs.overlapping_steps,
    "cluster_instance_hours": runs.cluster_instance_hours,
    "dedupe_gauge_samples": runs.dedupe_gauge_samples,
    "gauge_period_maximum": runs.gauge_period_maximum,
    "gauge_gaps": runs.gauge_gaps,
    "cluster_hourly_utilization": runs.cluster_hourly_utilization,
    "step_usage_integral": runs.step_usage_integral,
    # Positions, similarity and sketches.
    "positional_index": textmining.positional_index,
    "bigram_counts": textmining.bigram_counts,
    "cooccurrence_pmi": textmining.cooccurrence_pmi,
    "tf_idf_top_terms_per_file": textmining.tf_idf_top_terms_per_file,
    "postings_by_file": textmining.postings_by_file,
    "approx_distinct_terms": textmining.approx_distinct_terms,
    "approx_top_terms": textmining.approx_top_terms,
    "duplicate_files": textmining.duplicate_files,
    "near_duplicate_files": textmining.near_duplicate_files,
    "duplicate_doc_groups": textmining.duplicate_doc_groups,
    # Incremental maintenance, late data and models.
    "incremental_term_counts": incremental.incremental_term_counts,
    "index_incremental_merge": incremental.index_incremental_merge,
    "upsert_step_states": incremental.upsert_step_states,
    "late_windowed_files": lateness.late_windowed_files,
    "gauge_late_samples": lateness.gauge_late_samples,
    "collection_classifier": learning.collection_classifier,
    "kmeans_file_clusters": learning.kmeans_file_clusters,
    "duration_model": learning.duration_model,
    # The jobs' building blocks.
    "normalize_text": building_blocks.normalize_text,
    "tokenize": building_blocks.tokenize,
    "count_terms": building_blocks.count_terms,
    "collect_postings": building_blocks.collect_postings,
    "tiers_by_collection": building_blocks.tiers_by_collection,
    "tiers_by_shard_prefix": building_blocks.tiers_by_shard_prefix,
    "run_durations": building_blocks.run_durations,
    "run_peak_usage": building_blocks.run_peak_usage,
    "run_resource_seconds": building_blocks.run_resource_seconds,
}

FORMATS = ("parquet", "csv", "json")


def run_report(spark: SparkSession, name: str, tables_dir: str, output: str, fmt: str = "parquet") -> None:
    """Compute report ``name`` over ``tables_dir`` and write it to the new folder ``output``."""
    if name not in REPORTS:
        raise KeyError(f"unknown report {name!r}")
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    writer = REPORTS[name](spark, tables_dir).write.mode("errorifexists")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(output)


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if args == ["--list"]:
        print("\n".join(sorted(REPORTS)))
        return 0
    if len(args) not in (3, 4) or args[0] not in REPORTS:
        print("usage: reports.py <report> <tables_dir> <output> [parquet|csv|json] | --list", file=sys.stderr)
        return 2
    from wordmill.session import build_session
    spark = build_session(f"wordmill-{args[0]}")
    run_report(spark, args[0], args[1], args[2], *(args[3:] or ["parquet"]))
    return 0


if __name__ == "__main__":
    sys.exit(main())
