"""Extract the main text of web pages using per-host wrapper induction.

1. Parse each page once into a full tree. Pages on a host whose trees have the same paths share an outline,
   and the most common tree among them is the outline's exemplar.
2. Align each distinct page with its exemplar using simple tree matching, and emit a vote for each block in
   the slot where it occurs. A page that is the only one in its outline is aligned with the most similar other
   outline on its host, found through an inverted index of paths.
3. Blocks that occur in the same slot on nearly all pages, and on at least two, form the template. The rest are
   aggregated into statistics for the variable slots. Together these make up the outline's wrapper.
4. Align each page again and extract its article using those statistics; see `articles`.

Trees are grouped without their text and votes are partially aggregated before the shuffle, so a host can
have any number of pages and layouts.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.llm.articles import SlotStats, extract_article_text
from parcelspec.llm.batches import iter_chunks, map_text_batches
from parcelspec.llm.characters import strings
from parcelspec.llm.page_trees import Page, Shape, parse_page
from parcelspec.llm.tree_matching import UNPAIRED, place_nodes
from parcelspec.operators.joins import skew_join
from parcelspec.operators.ranking import first_per_key, top_per_key
from parcelspec.storage.scratch import stage

_GROUP_KEY = ["host", "outline"]
_SLOT_KEY = [*_GROUP_KEY, "slot"]
_VOTE_COLUMNS = ["slot", "digest", "leaves", "prose", "links"]
# Sentinel digest for a vote on the slot itself. Block digests are odd, so they cannot collide with it.
_SLOT_SENTINEL = 0
_SHAPE_CACHE_SIZE = 256


def extract_main_text(pages: DataFrame, min_constant_ratio: float = 0.9) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each row of `page_id`, `url` and `html`.

    Blocks are whitespace-normalized, trimmed and joined with newlines. Null or empty HTML produces empty text.
    There is no limit on page length, nesting depth or table rows. A page with no host, or the only page on its
    host, is extracted using its own markup and statistics. Duplicate pages vote once but are all returned.
    Other columns are ignored, and empty input produces empty output.
    """
    trees = stage(parse_pages(pages), "page-trees", compression="zstd")
    return apply_wrappers(trees, induce_wrappers(trees, min_constant_ratio))


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into `page_id`, `url`, `host`, `outline`, its tree (`shape`, `blocks`) and the block `texts`."""
    tree = map_text_batches(
        "html", _read, "outline long, shape string, blocks binary, texts string"
    ).alias("tree")
    return pages.select("page_id", "url", tree).select(
        "page_id", "url", extract_host("url").alias("host"), "tree.*"
    )


def induce_wrappers(trees: DataFrame, min_constant_ratio: float = 0.9) -> DataFrame:
    """Return the `exemplar` and JSON-encoded `slots` for each `host` and `outline` in the output of `parse_pages`.

    A block is constant if it occurs in the same slot on at least two pages, and on at least `min_constant_ratio`
    of the pages with that slot. If it is also variable text on at least as many pages elsewhere, it is treated
    as a common phrase shared by chance and excluded from the template.
    """
    distinct_trees = stage(
        trees.filter("length(blocks) > 0")
        .select(*_GROUP_KEY, "shape", "blocks")
        .dropna()
        .distinct(),
        "voters",
    )
    exemplars = stage(_select_exemplars(distinct_trees), "exemplars")
    trees_to_align = distinct_trees.withColumn("guest", F.lit(False)).unionByName(
        _match_singleton_outlines(exemplars).withColumn("guest", F.lit(True))
    )
    vote_schema = f"host string, outline long, lone boolean, {', '.join(f'{name} long' for name in _VOTE_COLUMNS)}"
    tree_pairs = skew_join(
        trees_to_align,
        exemplars.selectExpr(*_GROUP_KEY, "pages = 1 AS lone", "exemplar"),
        _GROUP_KEY,
    )
    agg_exprs = [
        F.count("*").alias("pages"),
        *(F.sum(name).alias(name) for name in ("leaves", "prose", "links")),
    ]
    vote_totals = stage(
        tree_pairs.mapInArrow(_generate_vote_batches, vote_schema)
        .groupBy(*_SLOT_KEY, "lone", "digest")
        .agg(*agg_exprs),
        "votes",
    )

    slot_counts = vote_totals.filter(F.col("digest") == _SLOT_SENTINEL).select(
        *_SLOT_KEY, F.col("pages").alias("voters")
    )
    repeated_blocks = skew_join(
        vote_totals.filter((F.col("digest") != _SLOT_SENTINEL) & (F.col("pages") > 1)),
        slot_counts,
        _SLOT_KEY,
    )
    constant_blocks = repeated_blocks.filter(
        F.col("pages") >= min_constant_ratio * F.col("voters")
    ).select(*_SLOT_KEY, "digest", "pages")
    constant_blocks = stage(constant_blocks, "constants")
    variable_blocks = skew_join(
        vote_totals, constant_blocks.drop("pages"), [*_SLOT_KEY, "digest"], "left_anti"
    )
    template = skew_join(
        constant_blocks,
        _find_common_phrases(constant_blocks, variable_blocks),
        ["digest"],
        "left_anti",
    )
    template = template.groupBy(*_SLOT_KEY).agg(
        F.collect_list("digest").alias("constants")
    )
    slots = _compute_slot_stats(variable_blocks).join(template, _SLOT_KEY, "left")
    slots_json = F.to_json(
        F.collect_list(F.struct(*slots.drop(*_GROUP_KEY).columns))
    ).alias("slots")
    return stage(
        exemplars.select(*_GROUP_KEY, "exemplar").join(
            slots.groupBy(*_GROUP_KEY).agg(slots_json), _GROUP_KEY
        ),
        "wrappers",
    )


def apply_wrappers(trees: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text from `parse_pages` output as `extract_main_text` does. `wrappers` may come from an earlier crawl."""
    input_cols = (
        "shape",
        "blocks",
        "texts",
        "exemplar.shape",
        "exemplar.blocks",
        "slots",
    )
    text = F.arrow_udf(_extract_texts, "string").asNondeterministic()(*input_cols)
    return skew_join(trees, wrappers, _GROUP_KEY, "left").select(
        "page_id", "url", text.alias("text")
    )


def _select_exemplars(trees: DataFrame) -> DataFrame:
    """Return each outline's `pages`, `paths` and `exemplar`, using the most common shape so a stub page cannot bias it."""
    shortest_blocks = F.min(F.struct(F.length("blocks"), "blocks")).blocks.alias(
        "blocks"
    )
    shapes = trees.groupBy(*_GROUP_KEY, "shape").agg(
        F.count("*").alias("pages"), shortest_blocks
    )
    most_common_tree = F.min(
        F.struct(
            -F.col("pages"),
            F.length("shape"),
            F.struct("shape", "blocks").alias("tree"),
        )
    ).tree
    outlines = shapes.groupBy(*_GROUP_KEY).agg(
        F.sum("pages").alias("pages"), most_common_tree.alias("exemplar")
    )
    paths = map_text_batches(
        "exemplar.shape",
        lambda batch: [[Shape(shape).paths for shape in strings(batch)]],
        "paths array<long>",
    )
    return outlines.withColumn("paths", paths["paths"])


def _match_singleton_outlines(exemplars: DataFrame) -> DataFrame:
    """For each single-page outline, return the exemplar of the closest candidate by Jaccard similarity of paths.

    Each path on a host contributes its two most common outlines as candidates, so one remains after dropping self-matches.
    """
    path_index = exemplars.select(
        *_GROUP_KEY, "pages", F.explode("paths").alias("path")
    )
    candidates = top_per_key(
        path_index, ["host", "path"], [F.desc("pages"), "outline"], 2, "place"
    )
    candidates = candidates.select("host", "path", F.col("outline").alias("other"))
    pairs = skew_join(
        path_index.filter("pages = 1"), candidates, ["host", "path"]
    ).filter("outline <> other")
    pairs = skew_join(
        pairs.select(*_GROUP_KEY, "other").distinct(),
        exemplars.selectExpr(*_GROUP_KEY, "paths AS own"),
        _GROUP_KEY,
    )
    pairs = skew_join(
        pairs, exemplars.withColumnRenamed("outline", "other"), ["host", "other"]
    )
    jaccard = F.size(F.array_intersect("own", "paths")) / F.size(
        F.array_union("own", "paths")
    )
    return first_per_key(
        pairs, _GROUP_KEY, [jaccard.desc(), F.desc("pages"), "other"]
    ).select(*_GROUP_KEY, "exemplar.*")


def _find_common_phrases(
    constant_blocks: DataFrame, variable_blocks: DataFrame
) -> DataFrame:
    """Return the digests of constant blocks that are variable text on at least as many pages.

    Single-page outlines are ignored because they provide no evidence of variation.
    """
    constant_counts = constant_blocks.groupBy("digest").agg(
        F.sum("pages").alias("fixed")
    )
    variable_by_digest = skew_join(
        variable_blocks.filter("NOT lone"), constant_counts, ["digest"]
    ).groupBy("digest", "fixed")
    return (
        variable_by_digest.agg(F.sum("pages").alias("pages"))
        .filter("pages >= fixed")
        .select("digest")
    )


def _compute_slot_stats(variable_blocks: DataFrame) -> DataFrame:
    """Compute the `SlotStats` metrics. `max(pages)` is the slot's own page count, since no block's count exceeds it."""
    sums = {
        "prose": F.sum("prose"),
        "fresh": F.expr("sum(prose DIV pages)"),
        "links": F.sum("links"),
    }
    means = ((total / F.sum("leaves")).alias(name) for name, total in sums.items())
    return variable_blocks.groupBy(*_SLOT_KEY).agg(
        F.max("pages").alias("pages"), *means
    )


def _read(htmls: pa.Array) -> list[tuple]:
    get_shape = lru_cache(_SHAPE_CACHE_SIZE)(Shape)
    rows = []
    for html in strings(htmls):
        page, texts = parse_page(html, get_shape)
        rows.append(
            (
                page.shape.outline,
                page.shape.written,
                page.packed_blocks(),
                "\n".join(texts),
            )
        )
    return list(zip(*rows))


class _TreeCache:
    """Deserializes pages, with LRU caches for the shapes, exemplars and slots that many rows share."""

    def __init__(self) -> None:
        memoize = lru_cache(_SHAPE_CACHE_SIZE)
        self._shape, self.exemplar, self.slots = (
            memoize(Shape),
            memoize(self.page),
            memoize(self._slots),
        )

    def page(self, shape: str, blocks: bytes) -> Page:
        return Page.unpack(self._shape(shape), blocks)

    @staticmethod
    def _slots(slots_json: str) -> dict[int, SlotStats]:
        return {
            record.pop("slot"): SlotStats(
                constants=frozenset(record.pop("constants", ())), **record
            )
            for record in json.loads(slots_json)
        }


def _get_page_votes(page: Page, exemplar: Page, guest: bool) -> list[tuple]:
    """Return a page's votes for slots and blocks.

    A `guest` page, taken from another outline, only confirms the exemplar's blocks, because the rest
    of its text may be a different kind of content.
    """
    node_slots = place_nodes(page, exemplar)
    blocks = {
        (node_slots[block.node], block.digest): block
        for block in page.blocks
        if node_slots[block.node] != UNPAIRED
    }
    if guest:
        return [
            (*key, 0, 0, 0)
            for key in blocks.keys() & {block[:2] for block in exemplar.blocks}
        ]
    leaf_counts = Counter(
        node_slots[node] for node in {block.node for block in page.blocks}
    )
    slot_votes = [
        (slot, _SLOT_SENTINEL, count, 0, 0)
        for slot, count in leaf_counts.items()
        if slot != UNPAIRED
    ]
    return slot_votes + [
        (*key, 0, block.prose, block.links) for key, block in blocks.items()
    ]


def _generate_vote_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cache = _TreeCache()
    group_cols = [*_GROUP_KEY, "lone"]
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunks(batch["blocks"])
    ):
        pages = map(cache.page, strings(rows["shape"]), strings(rows["blocks"]))
        exemplars = map(cache.exemplar, *map(strings, rows["exemplar"].flatten()))
        votes_per_page = list(
            map(_get_page_votes, pages, exemplars, rows["guest"].to_pylist())
        )
        votes = np.array(
            [vote for page_votes in votes_per_page for vote in page_votes], np.int64
        ).reshape(-1, len(_VOTE_COLUMNS))
        group_keys = rows.select(group_cols).take(
            np.repeat(np.arange(len(rows)), list(map(len, votes_per_page)))
        )
        yield pa.record_batch(
            [*group_keys.columns, *map(pa.array, votes.T)],
            [*group_cols, *_VOTE_COLUMNS],
        )


def _extract_texts(*columns: pa.Array) -> pa.Array:
    cache = _TreeCache()

    def extract_page_text(
        shape: str,
        blocks: bytes,
        texts: str,
        exemplar_shape: str,
        exemplar_blocks: bytes,
        slots_json: str,
    ) -> str:
        page = cache.page(shape, blocks)
        stats_by_node = {}
        if slots_json:
            node_slots = place_nodes(
                page, cache.exemplar(exemplar_shape, exemplar_blocks)
            )
            stats_by_node = dict(
                enumerate(map(cache.slots(slots_json).get, node_slots))
            )
        return extract_article_text(page, texts.split("\n"), stats_by_node)

    text_chunks = (
        map(extract_page_text, *(strings(column[chunk]) for column in columns))
        for chunk in iter_chunks(columns[2])
    )
    return pa.chunked_array(
        [pa.array(text_chunk, pa.string()) for text_chunk in text_chunks], pa.string()
    ).combine_chunks()
