"""CLI entry point for the corpus jobs: python -m dbvitals.llm <job> <data folder> [options]."""

from dbvitals.cli import main
from dbvitals.llm import jobs

JOBS = (
    jobs.license_scan,
    jobs.perplexity_scores,
    jobs.benchmark_leaks,
    jobs.near_duplicates,
    jobs.surrogate_texts,
    jobs.mixture_shards,
    jobs.nearest_embeddings,
    jobs.toxicity_scores,
    jobs.page_texts,
    jobs.packed_sequences,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
