"""Extract the main text of web pages by removing each site's boilerplate.

Each page becomes a token stream, with one token per sentence and its tag. The streams of a host
are concatenated, and a suffix array finds the long substrings shared by distinct pages. Those are
removed, and the unique runs are kept. A large host spans several shards whose counts are summed,
so results don't depend on shard boundaries.

Repetition alone can't detect the menu of a single-page host, and would remove a quotation shared
by several articles, so markup is also used as a signal: see `BoilerplateRules`.
"""

import json
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lower, regexp_extract, struct

from tarmac.llm.batches import batched_udf, chunk_by_size, iter_rows, run_starts, mix64
from tarmac.llm.corpus import row_key, to_utf8_bytes
from tarmac.llm.html_blocks import (
    HEADING_TAGS,
    WHOLE_PAGE,
    Block,
    Container,
    Zone,
    parse_blocks,
)
from tarmac.llm.suffix_array import (
    SEPARATOR,
    compute_lcp_array,
    invert_permutation,
    suffix_array,
)
from tarmac.operators.skew import repartition_small_input, salted_join
from tarmac.session import materialize_as_parquet
from tarmac.tasks import Batches

SHARD_TOKENS = 2**18
_TOKEN_DTYPE = np.dtype([("hash", "<u8"), ("chars", "u1"), ("undecided", "?")])


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying text as boilerplate.

    Text marked up as a menu, advert, comment or similar is always boilerplate, as is everything
    outside `<main>` and `<article>` on a page that has them. The article is the `<article>`, or
    else the element that directly contains the most text, plus structurally equivalent elements.
    Text in other elements after the article is also removed. Text only as frequent as the article's
    least frequent text doesn't count as repeated, so an article published at several URLs is kept.

    Attributes:
        min_chars: The minimum number of characters for a token run to count as long, at most 255.
        min_pages: Outside the article, a sentence is removed if it is in a long run shared by at
            least this many of the host's pages, or in a block that is mostly links.
        min_template_pages, template_share: Inside the article, the run must appear on at least
            this many pages and on at least this fraction of the host's pages.
    """

    min_chars: int = 30
    min_pages: int = 2
    min_template_pages: int = 3
    template_share: float = 0.8

    def __post_init__(self) -> None:
        if not 1 <= self.min_chars <= 255:
            raise ValueError(
                f"min_chars must lie between 1 and 255, not {self.min_chars}"
            )


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Extract each page's main text from `html` as (`page_id`, `url`, `text`, `n_repeated_chars`).

    `text` contains the non-boilerplate blocks in order, separated by blank lines.
    `n_repeated_chars` counts the characters removed solely because they repeat within the host.

    Null HTML is treated as empty and produces empty text. A page without a host is classified by
    its markup alone. Duplicate rows count as one page, and each gets that page's result. Empty
    input produces empty output.
    """
    keyed_df = repartition_small_input(pages.select("page_id", "url", "html")).select(
        row_key("page_id", "url", "html").alias("page"),
        "url",
        to_utf8_bytes("html").alias("html"),
    )
    tokenize_udf = batched_udf(
        partial(map, partial(_build_token_stream, rules)), "binary"
    )
    streams = materialize_as_parquet(
        keyed_df.withColumn("host", extract_host(col("url")))
        .filter(col("host") != "")
        .select("host", "page", tokenize_udf("host", "html").alias("tokens"))
    )

    # Re-parsing is cheaper than storing the blocks. They are compressed before the shuffle.
    pack_udf = batched_udf(partial(map, _pack_candidate_blocks), "binary")
    select_udf = batched_udf(
        partial(map, partial(_select_main_text, rules)),
        "text string, n_repeated_chars long",
    )
    return (
        keyed_df.select("page", "url", pack_udf("html").alias("blocks"))
        .join(_find_repeated_runs(streams, rules), "page", "left")
        .select(
            col("page.id").alias("page_id"),
            "url",
            select_udf("blocks", "runs").alias("result"),
        )
        .select("page_id", "url", "result.*")
    )


def extract_host(url: Column) -> Column:
    """Return a URL's lower-case host without user, port or `www.`; empty if it has no host."""
    prefix_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?"
    return regexp_extract(lower(url), prefix_pattern + r"(\[[^\]]*\]|[^/?#:\s]*)", 1)


def _find_repeated_runs(streams: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Return each page's repeated token `runs` (`first`, `length`) with their total `n_pages`."""
    occurrences = materialize_as_parquet(
        streams.repartitionByRange("host", "page")
        .sortWithinPartitions("host", "page")
        .select("page.*", "tokens")
        .mapInArrow(
            partial(_count_in_shards, rules.min_chars),
            "id long, content long, first int, length int, run long, shard_pages long",
        )
    )
    totals = materialize_as_parquet(
        occurrences.filter(col("shard_pages") > 0)
        .groupBy("run")
        .agg(F.sum("shard_pages").alias("n_pages"))
        .filter(col("n_pages") > 1)
    )
    return (
        salted_join(occurrences, totals, "run", spread_by="content")
        .groupBy(struct("id", "content").alias("page"))
        .agg(collect_list(struct("first", "length", "n_pages")).alias("runs"))
    )


def _split_sentences(page: bytes) -> Iterator[tuple[int, Block]]:
    """Yield (block index, sentence) pairs. Each sentence is kept or removed as a unit.

    Blocks that the markup identifies as boilerplate or article content are not split.
    """
    for block_idx, block in enumerate(parse_blocks(page.decode(errors="replace"))):
        if block.zone in (Zone.FURNITURE, Zone.ARTICLE):
            yield block_idx, block
            continue
        for sentence in re.split("(?<=[.!?]) ", block.text):
            yield block_idx, block._replace(text=sentence)
            block = block._replace(shared_depth=block.container.depth)


def _build_token_stream(rules: BoilerplateRules, host: str, page: bytes) -> bytes:
    """Serialize a page's tokens, seeding their hashes so they only match within the same host.

    The first token represents the host, so its count is the host's page count. The last is a
    placeholder for a separator.
    """
    seed = xxhash.xxh64_intdigest(host.encode())
    tokens = [
        (
            xxhash.xxh64_intdigest(
                f"{block.tag} {not block.zone} {block.text}".encode(), seed
            ),
            min(len(block.text), rules.min_chars),
            block.zone != Zone.FURNITURE,
        )
        for _, block in _split_sentences(page)
    ]
    return np.array(
        [(seed, rules.min_chars, True), *tokens, (0, 0, False)], _TOKEN_DTYPE
    ).tobytes()


def _count_in_shards(min_chars: int, batches: Batches) -> Batches:
    distinct = (
        next(group) for _, group in groupby(iter_rows(batches), lambda row: row[:2])
    )
    for shard in chunk_by_size(
        distinct, lambda row: len(row[2]), SHARD_TOKENS * _TOKEN_DTYPE.itemsize
    ):
        ids, content_hashes, streams = zip(*shard)
        sizes = np.array(list(map(len, streams))) // _TOKEN_DTYPE.itemsize
        token_pages = np.repeat(np.arange(len(shard)), sizes)
        tokens = np.frombuffer(b"".join(streams), _TOKEN_DTYPE)
        starts, lengths, hashes, counts = np.hstack(
            list(_find_long_runs(tokens, token_pages, min_chars))
        )
        run_pages = token_pages[starts]
        yield pa.record_batch(
            {
                "id": pa.array(ids, pa.int64()).take(run_pages),
                "content": pa.array(content_hashes, pa.int64()).take(run_pages),
                "first": pa.array(
                    starts - (np.cumsum(sizes) - sizes)[run_pages], pa.int32()
                ),
                "length": pa.array(lengths, pa.int32()),
                "run": hashes,
                "shard_pages": counts,
            }
        ).take(np.argsort(starts, kind="stable"))


def _find_long_runs(
    tokens: np.ndarray, token_pages: np.ndarray, min_chars: int
) -> Iterator[np.ndarray]:
    """Find the shortest runs of at least `min_chars` characters that start or end at each token.

    Yields arrays whose rows are start, length, hash and page count. Any longer repeat is composed
    of these runs. Identical runs are adjacent in the suffix array, and their distinct page count is
    reported only on the first occurrence.
    """
    char_offsets = np.append(0, np.cumsum(tokens["chars"], dtype=np.int64))
    candidate_cumsum = np.append(0, np.cumsum(tokens["undecided"]))
    positions = np.flatnonzero(tokens["chars"])
    forward_stops = np.searchsorted(char_offsets, char_offsets[positions] + min_chars)
    backward_starts = (
        np.searchsorted(char_offsets, char_offsets[positions + 1] - min_chars, "right")
        - 1
    )
    starts, stops = np.divmod(
        np.union1d(
            positions << 32 | forward_stops, backward_starts << 32 | positions + 1
        ),
        2**32,
    )
    is_valid = (stops < len(tokens)) & (
        token_pages[starts] == token_pages.take(stops - 1, mode="clip")
    )
    # The host token forms its own run and is excluded from all others.
    is_valid &= ~run_starts(token_pages)[starts] | (stops == starts + 1)
    is_candidate = is_valid & (
        candidate_cumsum.take(stops, mode="clip") > candidate_cumsum[starts]
    )
    starts, lengths = starts[is_candidate], (stops - starts)[is_candidate]

    symbols = np.unique(tokens["hash"], return_inverse=True)[1] + 1
    symbols[tokens["chars"] == 0] = SEPARATOR
    order = suffix_array(symbols, lengths.max())
    lcp = compute_lcp_array(symbols, order, lengths.max())
    ranks = invert_permutation(order)
    for length in np.unique(lengths):
        offsets = starts[lengths == length]
        group_ids = np.cumsum(lcp < length)[ranks[offsets]]
        group_order = np.argsort(group_ids, kind="stable")
        offsets = offsets[group_order]
        group_ids = group_ids[group_order]
        group_starts = np.flatnonzero(run_starts(group_ids))
        counts = np.zeros(len(offsets), np.int64)
        counts[group_starts] = np.add.reduceat(
            run_starts(group_ids, token_pages[offsets]).astype(int), group_starts
        )
        hashes = np.uint64(length)
        for step in range(length):
            hashes = mix64(hashes + tokens["hash"][offsets + step])
        yield np.stack(
            [offsets, np.full(len(offsets), length), hashes.view(np.int64), counts]
        )


def _pack_candidate_blocks(page: bytes) -> bytes:
    """Serialize and compress the sentences not excluded by markup, with their token indices."""
    parts = list(enumerate(_split_sentences(page), start=1))
    min_zone = (
        Zone.MAIN
        if any(part.zone >= Zone.MAIN for _, (_, part) in parts)
        else Zone.UNMARKED
    )
    candidates = [
        (idx, block_idx, *part)
        for idx, (block_idx, part) in parts
        if part.zone >= min_zone
    ]
    return zlib.compress(json.dumps(candidates, ensure_ascii=False).encode(), 1)


def _select_main_text(
    rules: BoilerplateRules, packed: bytes, runs: list[dict] | None
) -> tuple[str, int]:
    blocks, block_indices = {}, {}
    for idx, block_idx, *fields, container in json.loads(zlib.decompress(packed)):
        blocks[idx], block_indices[idx] = (
            Block(*fields, Container(*container)),
            block_idx,
        )
    page_counts = dict.fromkeys([0, *blocks], 1)
    for run in runs or ():
        for idx in range(run["first"], run["first"] + run["length"]):
            page_counts[idx] = max(page_counts.get(idx, 1), run["n_pages"])

    article = _find_article_blocks(blocks, page_counts)
    min_count = min(map(page_counts.get, article), default=1)
    template_threshold = max(
        rules.min_template_pages, rules.template_share * page_counts[0]
    )
    unique = [
        idx
        for idx in blocks
        if page_counts[idx] == min_count
        or page_counts[idx]
        < (template_threshold if idx in article else rules.min_pages)
    ]
    article_end = _find_article_end(article, blocks)
    selected = [
        idx
        for idx in unique
        if idx in article
        or (
            idx < article_end
            and (not blocks[idx].is_links or blocks[idx].tag in HEADING_TAGS)
        )
    ]
    texts = (
        " ".join(blocks[i].text for i in group)
        for _, group in groupby(selected, block_indices.get)
    )
    return "\n\n".join(texts), sum(
        len(blocks[idx].text) for idx in blocks.keys() - unique
    )


def _find_article_blocks(
    blocks: dict[int, Block], page_counts: dict[int, int]
) -> set[int]:
    if explicit_article := {
        idx for idx, block in blocks.items() if block.zone == Zone.ARTICLE
    }:
        return explicit_article
    prose = {idx: block for idx, block in blocks.items() if not block.is_links}
    if not prose:
        return set()
    container_scores = Counter()
    for idx, block in prose.items():
        container_scores[block.container] += len(block.text) / page_counts[idx]
    ((top_container, _),) = container_scores.most_common(1)
    min_count = min(
        page_counts[idx]
        for idx, block in prose.items()
        if block.container == top_container
    )
    # Structurally equivalent containers and the page root may also contain boilerplate.
    article_indices = [
        idx
        for idx, block in prose.items()
        if block.container == top_container != WHOLE_PAGE
        or (
            block.container.shape == top_container.shape
            and page_counts[idx] == min_count
        )
    ]
    return {idx for idx in blocks if article_indices[0] <= idx <= article_indices[-1]}


def _find_article_end(article: set[int], blocks: dict[int, Block]) -> float:
    """Return the index of the first block after the article's last container, or infinity if none.

    Blocks from there on are assumed to be comments and teasers.
    """
    if not article:
        return math.inf
    last_idx = max(article)
    depth = blocks[last_idx].container.depth - (blocks[last_idx].tag == "div")
    trailing = (
        i for i, block in blocks.items() if i > last_idx and block.shared_depth < depth
    )
    return next(trailing, math.inf)
