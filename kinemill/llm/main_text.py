"""Extract the main text of web pages by consensus voting within each host.

Scoring a page in isolation is unreliable: a block of teasers may outscore a short article. Pages on
a host share templates, though, so each page scores its containers and votes for the tag and class
path of the best one. Spark aggregates the votes by host, and a second pass extracts each page at
its host's winning paths.

A host may have many templates, and the article path in one may hold teasers in another. The winning
paths on a page are therefore compared pairwise: by their score on that page times the square of
their votes from pages with text at both paths. The path with the fewest losses is used. A page
falls back to its own best path if it has no winning path or no host, or if its best container is an
`article` with a headline that the winner lacks.

All text in the selected container is kept, except page chrome and boilerplate blocks that repeat
verbatim in most of the distinct articles at that path.

Pages have `page_id`, `url` and `html` columns. Edge cases:

- Null or empty html yields empty text, and a page with a null url has no host. Long pages are not
  truncated, and malformed markup is repaired much as a browser would.
- Ties in votes or losses are broken by the higher score on the page, then by document order. Each
  duplicate row casts its own vote and gets its own result.
- Empty input returns no rows, and extra columns are ignored regardless of their names.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kinemill.llm.scored_page import ScoredPage, digest
from kinemill.llm.texts import map_texts, sanitize_text
from kinemill.operators.joins import Lookup
from kinemill.sources.storage import stage

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_HASH, _HASHES = pa.int64(), pa.list_(pa.int64())
_PAGE_VOTE_TYPE = pa.struct(
    {
        "path": pa.string(),
        "key": _HASH,
        "rivals": _HASHES,
        "article": _HASH,
        "inserts": _HASHES,
    }
)
_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
)


@dataclass(frozen=True)
class VotingConfig:
    """Thresholds for selecting winning paths and detecting boilerplate within them."""

    min_votes: int = 2
    # Minimum fraction of the host's votes. The default caps each host at 1,000 winning paths.
    min_share: float = 0.001
    # Boilerplate must exceed this fraction of a path's distinct articles and meet this count.
    boilerplate_share: float = 0.5
    boilerplate_articles: int = 5


class PageVote(NamedTuple):
    """A page's best path, the keys of competing paths (`rivals`), and its content hashes."""

    path: str
    key: int
    rivals: list[int]
    article: int
    inserts: list[int]


class ExtractionResult(NamedTuple):
    """A page's main text, its container path, and whether host consensus selected that path."""

    text: str
    path: str | None
    by_consensus: bool


def select_winning_paths(
    pages: DataFrame, config: VotingConfig = VotingConfig()
) -> DataFrame:
    """Return one row per `host` and winning `path`, with its `key` and `votes`.

    `against` maps each other winner's key to this path's votes from pages with text at both paths.
    `boilerplate` holds the hashes of the blocks that repeat across this path's articles.
    """

    def compute_votes(batch: pa.LargeStringArray) -> pa.StructArray:
        return pa.array(map(ballot_of, batch.to_pylist()), _PAGE_VOTE_TYPE)

    vote_col = map_texts(
        "html", compute_votes, from_arrow_type(_PAGE_VOTE_TYPE).simpleString()
    ).alias("ballot")
    votes = _with_host(pages).where("host != ''").select("host", vote_col)
    votes = stage(votes.where("ballot IS NOT NULL").select("host", "ballot.*"))
    host_totals = votes.groupBy("host").agg(F.count("*").alias("turnout"))
    threshold = F.greatest(F.col("turnout") * config.min_share, F.lit(config.min_votes))
    path_counts = votes.groupBy("host", "key", "path").agg(F.count("*").alias("votes"))
    winners = stage(
        path_counts.join(host_totals, "host")
        .where(F.col("votes") >= threshold)
        .drop("turnout")
    )
    pairwise_votes = _count_pairwise_votes(votes, winners)
    boilerplate = _find_boilerplate(votes, config)
    return winners.join(pairwise_votes, ["host", "key"], "left").join(
        boilerplate, ["host", "key"], "left"
    )


def extract_main_text(pages: DataFrame, winners: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text`, selected `path` and `by_consensus` flag."""

    @F.arrow_udf(from_arrow_type(_EXTRACTION_TYPE))
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html_batch, winners_batch in batches:
            rows = zip(
                html_batch.to_pylist(),
                winners_batch.to_pylist(maps_as_pydicts="strict"),
                strict=True,
            )
            yield pa.array(
                [main_text(html, host_winners or ()) for html, host_winners in rows],
                _EXTRACTION_TYPE,
            )

    winners_col = F.collect_list(F.struct("key", "against", "boilerplate")).alias(
        "winners"
    )
    pages = Lookup(winners.groupBy("host").agg(winners_col), ["host"]).join(
        _with_host(pages), "left"
    )
    result_col = extract(sanitize_text("html"), "winners").alias("found")
    return pages.select("page_id", "url", result_col).select(
        "page_id", "url", "found.*"
    )


def ballot_of(html: str) -> PageVote | None:
    """Return a page's vote for its best container, or None if the page has no text."""
    page = ScoredPage(html)
    if (best := page.best()) is None:
        return None
    key = page.parts[best].key
    blocks = page.blocks_at(best)
    competing_keys = [other for other in page.candidates() if other != key]
    # Fingerprint by the longest block, which duplicates share even if headlines or dates differ.
    article_hash = digest(max((block.text for block in blocks), key=len, default=""))
    return PageVote(
        page.path(best),
        key,
        competing_keys,
        article_hash,
        list(page.inserts(best, blocks).values()),
    )


def main_text(html: str, winners: Sequence[dict] = ()) -> ExtractionResult:
    """Extract a page's main text, given the `select_winning_paths` rows for its host."""
    page = ScoredPage(html)
    if (best := page.best()) is None:
        return ExtractionResult("", None, False)
    containers = page.candidates()
    page_winners = [winner for winner in winners if winner["key"] in containers]

    def pairwise_score(winner: dict, other: dict) -> float:
        votes = (winner["against"] or {}).get(other["key"], 0)
        return page.scores[containers[winner["key"]]] * votes**2

    def rank_key(winner: dict) -> tuple[int, float, int]:
        index = containers[winner["key"]]
        losses = sum(
            pairwise_score(other, winner) > pairwise_score(winner, other)
            for other in page_winners
        )
        return losses, -page.scores[index], index

    if selected := min(page_winners, key=rank_key, default=None):
        if not page.outranks(best, index := containers[selected["key"]]):
            text = page.text_at(index, set(selected["boilerplate"] or ()))
            return ExtractionResult(text, page.path(index), True)
    return ExtractionResult(page.text_at(best), page.path(best), False)


def _count_pairwise_votes(votes: DataFrame, winners: DataFrame) -> DataFrame:
    """For each path, count the pages that prefer it to each winning path."""
    return (
        votes.select("host", "key", F.explode("rivals").alias("rival"))
        .groupBy("host", "key", "rival")
        .count()
        .join(winners.selectExpr("host", "key AS rival"), ["host", "rival"], "semi")
        .groupBy("host", "key")
        .agg(F.expr("map_from_entries(collect_list(struct(rival, count))) AS against"))
    )


def _find_boilerplate(votes: DataFrame, config: VotingConfig) -> DataFrame:
    """For each path, collect the hashes of inserts that occur in most of its distinct articles.

    The share threshold bounds each list to a small multiple of the average inserts per article.
    """
    article_counts = votes.groupBy("host", "key").agg(
        F.count_distinct("article").alias("articles")
    )
    is_frequent = F.col("uses") > config.boilerplate_share * F.col("articles")
    return (
        votes.select("host", "key", "article", F.explode("inserts").alias("insert"))
        .groupBy("host", "key", "insert")
        .agg(F.count_distinct("article").alias("uses"))
        .where(F.col("uses") >= config.boilerplate_articles)
        .join(article_counts, ["host", "key"])
        .where(is_frequent)
        .groupBy("host", "key")
        .agg(F.collect_list("insert").alias("boilerplate"))
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))
    return pages.select("page_id", "url", "html", host.alias("host"))
