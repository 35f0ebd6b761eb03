"""Production configuration for the corpus jobs and the pipeline."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelspec.llm.mixing import MixtureLevel, MixtureConfig
from parcelspec.llm.token_files import TokenLayout

QUALITY_THRESHOLD = 0.7
# Keep a document if it has a detected language and at least this fraction of its letters is expected to be in it.
MIN_LANGUAGE_SCORE = 0.4
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TOKEN_LAYOUT = TokenLayout(end_id=2, sequence_length=2048)

# Sources for each curated domain. All other sources default to the "web" domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "science": ("src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "science": 0.2, "news": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.16, "fr": 0.16, "es": 0.16}


def build_mixture_config() -> MixtureConfig:
    """Build a mixture config with a token budget of 80% of the corpus and at most two epochs per document."""
    domain = F.lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    levels = [
        MixtureLevel("domain", DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, otherwise=0.02),
        MixtureLevel("source"),
    ]
    return MixtureConfig(
        levels, share=0.8, max_epochs=2, seed=1, derived={"domain": domain}
    )
