"""The command line of the corpus jobs: ``python -m tableferry.llm JOB DATA_DIR``."""

from tableferry.cli import main
from tableferry.llm import jobs

JOBS = (
    jobs.toxicity_scores,
    jobs.predicted_languages,
    jobs.language_model_scores,
    jobs.personal_data_report,
    jobs.exact_duplicate_groups,
    jobs.near_duplicate_groups,
    jobs.without_repeated_lines,
    jobs.benchmark_overlap,
    jobs.token_round_trip,
    jobs.token_counts,
    jobs.spelling_variants,
    jobs.benchmark_like_sample,
    jobs.balanced_shards,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
