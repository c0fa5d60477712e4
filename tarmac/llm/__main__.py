"""Run one corpus operator over a corpus folder, and write its result as Parquet."""

import argparse

from tarmac.llm import plans
from tarmac.session import session_builder

PLANS = {
    "line-dedup": plans.texts_without_boilerplate,
    "repeated-strings": plans.repeated_strings,
    "chat": plans.training_conversations,
    "token-counts": plans.tokens_per_section,
    "near-duplicates": plans.near_duplicates,
    "archive": plans.archived_pages,
    "pack": plans.packed_documents,
    "benchmark-overlap": plans.benchmark_overlap,
    "quality": plans.quality_verdicts,
    "main-texts": plans.main_texts,
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser("python -m tarmac.llm", description=__doc__)
    parser.add_argument("plan", choices=PLANS)
    parser.add_argument("corpus", help="the corpus folder")
    parser.add_argument("output", help="a new folder")
    options = parser.parse_args()
    spark = session_builder("tarmac-llm").getOrCreate()
    PLANS[options.plan](spark, options.corpus).write.parquet(options.output)
