"""Command-line entry point for the corpus jobs: `python -m forecourt.llm JOB TABLES`."""

from forecourt.cli import main
from forecourt.llm import queries

JOBS = {
    "Extracting": (queries.page_texts,),
    "Filtering": (
        queries.document_languages,
        queries.quality_verdicts,
        queries.quality_rule_ablations,
        queries.quality_scores,
    ),
    "Cleaning": (
        queries.simhash_components,
        queries.benchmark_contamination,
        queries.personal_data_spans,
    ),
    "Tokens": (
        queries.document_token_counts,
        queries.token_budget,
        queries.piece_encodings,
        queries.training_shards,
    ),
}

if __name__ == "__main__":
    main(jobs=JOBS, purpose="Turn a text corpus into training data.")
