"""Public entry points for all jobs.

A job is called as ``job(spark, source)`` and returns a DataFrame. Jobs that write files also take
an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``. All other
parameters are keyword arguments.
"""

from meritflow.analysis.calibration import clipped_subject_stats, subject_difficulty
from meritflow.analysis.cohort import (
    approx_national_standing,
    district_zscore_quantiles,
    grade_profiles,
    pass_rate_cube,
    school_league_table,
)
from meritflow.analysis.equating import equate_sittings
from meritflow.analysis.marking import (
    centre_mark_outliers,
    paper_correlations,
    recheck_sample,
)
from meritflow.analysis.roster import linked_registrations, school_name_variants
from meritflow.analysis.subjects import (
    approx_quota_cutoffs,
    borderline_candidates,
    mark_distribution,
    subject_prize_winners,
)
from meritflow.corrections.audit import mark_history, rekeying_mismatches, results_as_of
from meritflow.dumps.contents import (
    dump_literals,
    dump_rows,
    dump_schema,
    dump_unescape,
)
from meritflow.dumps.importing import import_sql_dump
from meritflow.dumps.replaying import dump_key_violations, replay_dump_with_keys
from meritflow.dumps.restoring import restore_dump_files
from meritflow.dumps.sittings import (
    dump_replace_latest,
    dump_typed_table,
    results_from_dump,
)
from meritflow.models.fail_risk import predict_fail_risk
from meritflow.models.missing_paper import estimate_missing_paper
from meritflow.models.profiles import candidate_profile_clusters
from meritflow.quality.progress import (
    approx_candidates_entered,
    centre_entry_progress,
    students_without_marks,
)
from meritflow.quality.tables import check_unique_keys, scan_tables
from meritflow.quality.validation import validate_marks, validate_roster
from meritflow.ranking.catalog import publish_results_catalog
from meritflow.ranking.questions import sql_over_stages
from meritflow.ranking.quotas import (
    cutoff_versus_quota,
    cutoffs_from_quotas,
    grade_by_quota,
)
from meritflow.ranking.run import final_results
from meritflow.ranking.stages import (
    final_marks,
    merit_list_order,
    stream_ranks,
    stream_scores,
    subject_marks,
    subject_scores,
    subject_stats,
)
from meritflow.ranking.variants import (
    complete_cases,
    rank_shift_by_truncation,
    strict_subject_scores,
    total_division_modes,
    zscore_within_school,
)
from meritflow.reports.archive import archive_ranking_run
from meritflow.reports.districts import export_district_sheets
from meritflow.reports.extracts import export_results_csv, export_stage_json
from meritflow.reports.script import export_database_script
from meritflow.streaming.intake import (
    streaming_correction_alerts,
    streaming_entry_validation,
    streaming_marks_upsert,
)
from meritflow.streaming.monitoring import (
    streaming_candidate_completion,
    streaming_clerk_sessions,
    streaming_entry_rate,
)
from meritflow.streaming.standings import (
    streaming_subject_stats,
    streaming_top_national,
)

__all__ = [
    "approx_candidates_entered",
    "approx_national_standing",
    "approx_quota_cutoffs",
    "archive_ranking_run",
    "borderline_candidates",
    "candidate_profile_clusters",
    "centre_entry_progress",
    "centre_mark_outliers",
    "check_unique_keys",
    "clipped_subject_stats",
    "complete_cases",
    "cutoff_versus_quota",
    "cutoffs_from_quotas",
    "district_zscore_quantiles",
    "dump_key_violations",
    "dump_literals",
    "dump_replace_latest",
    "dump_rows",
    "dump_schema",
    "dump_typed_table",
    "dump_unescape",
    "equate_sittings",
    "estimate_missing_paper",
    "export_database_script",
    "export_district_sheets",
    "export_results_csv",
    "export_stage_json",
    "final_marks",
    "final_results",
    "grade_by_quota",
    "grade_profiles",
    "import_sql_dump",
    "linked_registrations",
    "mark_distribution",
    "mark_history",
    "merit_list_order",
    "paper_correlations",
    "pass_rate_cube",
    "predict_fail_risk",
    "publish_results_catalog",
    "rank_shift_by_truncation",
    "recheck_sample",
    "rekeying_mismatches",
    "replay_dump_with_keys",
    "restore_dump_files",
    "results_as_of",
    "results_from_dump",
    "scan_tables",
    "school_league_table",
    "school_name_variants",
    "sql_over_stages",
    "stream_ranks",
    "stream_scores",
    "streaming_candidate_completion",
    "streaming_clerk_sessions",
    "streaming_correction_alerts",
    "streaming_entry_rate",
    "streaming_entry_validation",
    "streaming_marks_upsert",
    "streaming_subject_stats",
    "streaming_top_national",
    "strict_subject_scores",
    "students_without_marks",
    "subject_difficulty",
    "subject_marks",
    "subject_prize_winners",
    "subject_scores",
    "subject_stats",
    "total_division_modes",
    "validate_marks",
    "validate_roster",
    "zscore_within_school",
]
