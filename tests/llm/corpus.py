"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.making import make_df

SYLLABLES = {
    "en": "th he in er an re on ing ed ou".split(),
    "de": "sch ung ei ch ver keit ü ä be zu".split(),
    "fi": "kk aa lla ssa ii tt ki mä yy va".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

# Column names used by operators that could collide with input columns.
CONFLICTING_COLUMNS = """row found score path epoch rank digest serial slot fingerprint identity matches spans host text_sha256
    n_tokens origin content header turns exemplar votes _route _place count""".split()


def prose(rng: Random, num_words: int, lang: str = "en") -> str:
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, lang[, source]])` tuples and add the conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(
        make_df(
            spark, "doc_id long, text string, lang string, source string", padded_rows
        )
    ).repartition(3)


def make_edge_case_rows(first_id: int = 9000, long_words: int = 200_000) -> list[tuple]:
    """Return rows with null, empty, blank, unusual and very long text, plus a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\r\n",
        "123 ?!",
        "İß\0 𝔘 😀 é́ \U0010ffff",
        prose(Random(0), long_words),
    ]
    duplicate_row = (first_id + len(texts), "one row that comes twice")
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, "a row without any id"),
    ]


def make_adversarial_texts(
    count: int, extra_fragments: Iterable[str] = ()
) -> list[str]:
    """Generate short texts from tokenizer edge cases: whitespace, contractions, mixed scripts and special tokens."""
    fragments = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\N{EM SPACE}",
        "\x1c",
        "\x85",
        "\0",
        "'s",
        "'ll",
        "'",
    ]
    fragments += ["the", " The", "e\N{COMBINING ACUTE ACCENT}"]
    fragments += [
        "ing",
        "é",
        "ñá",
        "ß",
        "Ж",
        "語",
        "😀",
        "12",
        "٣",
        "...",
        "-",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ]
    rng = Random(count)
    return [
        "".join(rng.choices([*fragments, *extra_fragments], k=rng.randrange(14)))
        for _ in range(count)
    ]
