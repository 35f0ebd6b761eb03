"""Map rare spelling variants to a frequent word at edit distance one.

The index follows Brodal and Gasieniec, "Approximate Dictionary Queries" (1996). Each prefix of a word is a
node in a forward trie, and each suffix is a node in a trie of the reversed words. A word is indexed by the
(prefix, suffix) node pair around each of its letters and each gap between them. Two words are at edit distance
one if and only if they share a key: both skip a letter (substitution), or only one does (insertion or deletion).

Keys are integer pairs rather than hashes, so matches need no verification. Each key has at most one word per
letter of the alphabet, plus one, and these words are only counted and ranked, never joined pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspec.llm.batches import sanitise_text
from parcelspec.llm.tries import Trie, build_trie
from parcelspec.operators.joins import skew_join
from parcelspec.storage.scratch import stage

# DuckDB equivalent of `find_spelling_variants` with the default config, reading from an `occurrences` table.
SPELLING_VARIANTS_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n, string_split(word, '') AS letters FROM occurrences
    WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
), shortened AS (
    SELECT word, n, place, letters[:place - 1] || letters[place + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, len(letters))) AS place FROM words)
    UNION ALL SELECT word, n, 0, letters FROM words
), near AS (
    SELECT DISTINCT own.word, other.word AS neighbour, other.n
    FROM shortened own JOIN shortened other USING (rest)
    WHERE own.word <> other.word AND (own.place = other.place OR own.place = 0 OR other.place = 0)
), forms AS (
    SELECT word, words.n, count(neighbour) AS n_near,
           first(neighbour ORDER BY near.n DESC, neighbour) FILTER (near.n >= 10 * words.n) AS form,
           max(near.n) FILTER (near.n >= 10 * words.n) AS form_n
    FROM words LEFT JOIN near USING (word) GROUP BY word, words.n
), chains AS (
    SELECT word, word AS root, form AS next FROM forms
    UNION ALL SELECT chains.word, forms.word, forms.form FROM chains JOIN forms ON forms.word = next
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE next IS NULL
"""


@dataclass(frozen=True)
class SpellingConfig:
    """Settings for word extraction and spelling variant detection.

    A word is a run of at least `shortest` characters from the regex character class `letters` that occurs at
    least `least_count` times. It is a variant of a neighbour that occurs at least `dominance` times as often.
    """

    letters: str = "A-Za-zÀ-ÿ"
    shortest: int = 7
    least_count: int = 2
    dominance: float = 10

    def __post_init__(self) -> None:
        if self.dominance <= 1 or self.shortest < 1:
            raise ValueError(
                "dominance must be above 1, or forms could run in a circle, and shortest at least 1"
            )


def extract_words(
    docs: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of letters that meets the minimum length.

    Only A-Z is lowercased. Null and empty texts produce no rows, and duplicate rows produce duplicate words.
    """
    matches = F.regexp_extract_all(
        sanitise_text("text"), F.lit(f"[{config.letters}]+"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("word")).filter(
        F.length("word") >= config.shortest
    )
    # `translate` is slow, so use it only for the few words containing both A-Z and non-ASCII letters.
    word = F.col("word")
    lowercased = F.when(F.octet_length(word) == F.length(word), F.lower(word)).when(
        ~word.rlike("[A-Z]"), word
    )
    return words.withColumn(
        "word",
        lowercased.otherwise(F.translate(word, ascii_uppercase, ascii_lowercase)),
    )


def find_spelling_variants(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return each word's `form`, `root`, `n`, `n_near` and `form_n`, given one row per `word` occurrence.

    Words are neighbours if they differ by one code point insertion, deletion or substitution. `form` is the
    most frequent neighbour, with ties broken by code point order, if it meets the `dominance` threshold;
    otherwise `form` and `form_n` are null. `root` is the last word in the chain of forms. There is no maximum
    word length. Null words and other columns are ignored, and empty input gives empty output.
    """
    counts = occurrences.groupBy(F.make_valid_utf8("word").alias("word")).count()
    counts = stage(counts.filter(F.col("count") >= config.least_count), "word-counts")
    prefix_trie = build_trie(counts.filter(F.length("word") >= config.shortest))
    suffix_trie = build_trie(prefix_trie.keys.select(F.reverse("key"), "node"))
    words = prefix_trie.keys.selectExpr("node AS word_id", "key AS word", "value AS n")
    neighbours = stage(
        _find_neighbours(
            _build_deletion_index(prefix_trie, suffix_trie), config.dominance
        ),
        "neighbourhoods",
    )
    forms = neighbours.filter("form_id IS NOT NULL").select("word_id", "form_id")
    variants = forms.join(_resolve_roots(forms), "word_id")
    variants = skew_join(variants, words.toDF("form_id", "form", "form_n"), ["form_id"])
    variants = skew_join(variants, words.drop("n").toDF("root_id", "root"), ["root_id"])
    result = words.join(neighbours.drop("form_id"), "word_id", "left").join(
        variants, "word_id", "left"
    )
    return result.selectExpr(
        "word",
        "form",
        "nvl(root, word) AS root",
        "n",
        "nvl(n_near, 0) AS n_near",
        "form_n",
    )


def _build_deletion_index(prefix_trie: Trie, suffix_trie: Trie) -> DataFrame:
    """Index each word by the `prefix` and `suffix` nodes around each `skipped` letter or gap.

    Positions where either node is unique to the word are omitted, since they cannot match another word.
    `repeats` flags a skipped letter that equals the preceding letter.
    """
    words = prefix_trie.keys.selectExpr(
        "node AS word_id", "value AS n", "key AS word", "path AS prefixes"
    ).join(
        suffix_trie.keys.selectExpr("value AS word_id", "path AS suffixes"), "word_id"
    )
    letters = F.col("letters")
    prefixes = F.col("prefixes")
    suffixes = F.col("suffixes")

    def build_entries(skip_letter: bool) -> Column:
        def build_entry(prefix: Column, position: Column) -> Column:
            suffix = F.get(
                suffixes, F.size(letters) - position - int(skip_letter)
            ).alias("suffix")
            is_repeat = (
                F.get(letters, position)
                .eqNullSafe(F.get(letters, position - 1))
                .alias("repeats")
            )
            return F.struct(
                prefix.alias("prefix"),
                suffix,
                F.lit(skip_letter).alias("skipped"),
                is_repeat,
            )

        return F.transform(prefixes, build_entry)

    # Build the entries before exploding them to avoid copying long words into every row.
    entries = words.withColumn("letters", F.split("word", ""))
    entries = entries.select(
        "word_id", "n", F.inline(F.concat(build_entries(True), build_entries(False)))
    )
    return suffix_trie.resolve(
        prefix_trie.resolve(entries.filter("suffix IS NOT NULL"), "prefix"), "suffix"
    )


def _find_neighbours(entries: DataFrame, dominance: float) -> DataFrame:
    """Return `n_near` and a nullable `form_id` for each word that has neighbours.

    Deleting any letter from a run of identical letters gives the same word, so only the first deletion counts.
    The most frequent word for a (prefix, suffix) key has no dominant neighbour under that key.
    """
    key_window = Window.partitionBy("prefix", "suffix")
    is_deletion = F.col("skipped") & ~F.col("repeats")
    entry_stats = entries.withColumns(
        {
            "skipping": F.count_if("skipped").over(key_window),
            "shorter": F.count_if(~F.col("skipped")).over(key_window),
            "longer": F.count_if(is_deletion).over(key_window),
            "best": F.min(F.struct((-F.col("n")).alias("rarity"), "word_id")).over(
                key_window
            ),
        }
    )
    neighbour_count = F.when(
        F.col("skipped"),
        F.col("skipping") - 1 + F.col("shorter") * is_deletion.cast("int"),
    )
    word_stats = (
        entry_stats.withColumn("near", neighbour_count.otherwise(F.col("longer")))
        .filter("near > 0")
        .groupBy("word_id", "n")
    )
    word_stats = word_stats.agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best")
    )
    form_id = F.when(
        -F.col("best.rarity") >= F.col("n") * dominance, F.col("best.word_id")
    )
    return word_stats.select("word_id", "n_near", form_id.alias("form_id"))


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the `root_id` of each `word_id` with a form by pointer jumping, doubling the hops each iteration."""
    roots = forms.selectExpr("word_id", "form_id AS root_id", "true AS moved")
    while not roots.filter("moved").isEmpty():
        next_roots = skew_join(
            roots,
            roots.selectExpr("word_id AS root_id", "root_id AS next"),
            ["root_id"],
            "left",
        )
        next_roots = next_roots.selectExpr(
            "word_id", "nvl(next, root_id) AS root_id", "next IS NOT NULL AS moved"
        )
        roots = stage(next_roots, "roots")
    return roots.drop("moved")
