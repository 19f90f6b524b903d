"""Main-text extraction from web pages, using per-host template consensus.

A host typically renders its pages from one or a few templates. Each page scores its containers and votes for
the path of tags and classes to the highest-scoring one. A host's winning paths then locate the article on all
of its pages, including those where the article is shorter than the surrounding text.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    make_valid_utf8,
    nullif,
    sort_array,
    struct,
)

from obsgrid.functions.urls import url_host
from obsgrid.llm.frames import (
    left_join_as_struct,
    with_temp_column,
    with_result_columns,
)
from obsgrid.llm.html_outline import CONTAINER_TAGS, BlockElement, Outline
from obsgrid.operators.joins import broadcast_if_small
from obsgrid.session import checkpoint

# Fraction of a container's text weight propagated to its parent, so that the tightest container scores highest.
_SCORE_PROPAGATION_FACTOR = 0.6
_ARTICLE_BONUS, _NAME_BONUS = 2.0, 1.5
_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
)


def find_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return, per `host`, the `paths` with enough votes, ordered by descending vote count and then by path.

    A page whose `url` has no host or whose `html` has no text does not vote; duplicate pages each vote.
    A host has at most `1 / min_share` paths. Only counts are shuffled, so a skewed host adds no extra cost.
    """

    @arrow_udf("string")
    def best_path(htmls: pa.Array) -> pa.Array:
        return pa.array((find_best_path(html.as_py()) for html in htmls), pa.string())

    # Mark the UDF nondeterministic so that the null filter does not make Spark parse each page twice.
    votes = pages.select(
        _host_column().alias("host"),
        best_path.asNondeterministic()(_html_column()).alias("path"),
    ).dropna()
    vote_counts = checkpoint(
        votes.groupBy("host", "path").agg(count("*").alias("votes"))
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    consensus_df = vote_counts.filter(col("votes") >= min_votes).join(
        host_totals, "host"
    )
    consensus_df = consensus_df.filter(col("votes") / col("turnout") >= min_share)
    ranked = sort_array(collect_list(struct(-col("votes"), "path")))
    return consensus_df.groupBy("host").agg(ranked["path"].alias("paths"))


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add each page's main `text`, its length `n_chars`, its container's `path`, and a `by_consensus` flag.

    The text comes from the container at the first of the host's `paths` present in the page, falling back to
    the page's highest-scoring container (the first, if tied). Menus, headers, footers, sidebars, notices, ads,
    forms, scripts, styles and comments are removed. Character references are decoded, whitespace within a
    block is collapsed to a single space, and blocks are joined with newlines.

    Null or empty `html`, or a page with only boilerplate, yields empty text and a null path. A page with a
    null `url` uses its own scores. Duplicate pages get identical results. Pages of any length or depth are
    parsed in full, in linear time. Pages are shuffled only if the paths table is too large to broadcast, in
    which case Spark splits skewed hosts.
    """

    @arrow_udf("text string, path string, by_consensus boolean")
    def extract(htmls: pa.Array, host_paths: pa.Array) -> pa.Array:
        extracted = (
            extract_page_text(html.as_py(), paths.as_py() or ())
            for html, paths in zip(htmls, host_paths)
        )
        return pa.array(extracted, _EXTRACTION_TYPE)

    paths = (
        find_consensus_paths(pages) if paths is None else paths.select("host", "paths")
    )
    df, consensus = left_join_as_struct(
        pages, _host_column(), broadcast_if_small(paths)
    )
    df, extracted = with_temp_column(
        df, extract.asNondeterministic()(_html_column(), consensus["paths"])
    )
    results = {
        "text": extracted["text"],
        "n_chars": length(extracted["text"]).cast("long"),
        "path": extracted["path"],
        "by_consensus": extracted["by_consensus"],
    }
    return with_result_columns(df, pages, results)


def find_best_path(html: str) -> str | None:
    """Return the normalized path of the page's highest-scoring container, e.g. 'body>div.wrap>article.post'."""
    page = Outline(html)
    scores = _score_containers(page)
    return _element_path(page, scores.index(max(scores))) if max(scores) else None


def extract_page_text(
    html: str, consensus_paths: Sequence[str] = ()
) -> tuple[str, str | None, bool]:
    """Return a page's main text, its container's path, and whether one of `consensus_paths` matched."""
    page = Outline(html)
    scores = _score_containers(page)
    matches = [
        max(idxs, key=scores.__getitem__)
        for path in consensus_paths
        if (idxs := _find_elements_by_path(page, path))
    ]
    # If the template's article container is empty, the page has no article, so do not fall back to the scores.
    candidates = matches or ([scores.index(max(scores))] if max(scores) else [])
    for idx in candidates:
        if text := _extract_container_text(page, idx):
            return text, _element_path(page, idx), bool(matches)
    return "", None, bool(matches)


def _score_containers(page: Outline) -> list[float]:
    """Score each container by its non-link, non-boilerplate text. An `article` is scored as a single unit."""
    weights = [0.0] * len(page.boxes)
    scores = [0.0] * len(page.boxes)
    for idx, _, non_link_chars in page.blocks:
        weights[idx] += non_link_chars
    for idx, element in reversed(list(enumerate(page.boxes))):
        if element.is_furniture:
            continue
        if is_candidate := element.tag in CONTAINER_TAGS and not element.in_article:
            bonus = (
                _ARTICLE_BONUS
                if element.tag == "article"
                else _NAME_BONUS if element.sounds_like_content else 1
            )
            scores[idx] = weights[idx] * bonus
        if idx:
            weights[element.parent] += weights[idx] * (
                _SCORE_PROPAGATION_FACTOR if is_candidate else 1
            )
    return scores


def _path_segment(element: BlockElement) -> str:
    """Return an element's tag and classes as a path segment.

    Classes containing digits tend to be page-specific, so they are used, with the digits masked, only if the
    element has no others.
    """
    stable_names = {name for name in element.names if not re.search("[0-9]", name)}
    names = stable_names or {re.sub("[0-9]+", "#", name) for name in element.names}
    return ".".join([element.tag, *sorted(names)]).replace(">", "_")


def _element_path(page: Outline, idx: int) -> str:
    segments = []
    while idx >= 0:
        segments.append(_path_segment(page.boxes[idx]))
        idx = page.boxes[idx].parent
    return ">".join(reversed(segments))


def _find_elements_by_path(page: Outline, path: str) -> list[int]:
    segments = path.split(">")
    matched_depths = {-1: 0}
    for idx, element in enumerate(page.boxes):
        depth = matched_depths.get(element.parent, len(segments))
        if (
            depth < len(segments)
            and not element.is_furniture
            and _path_segment(element) == segments[depth]
        ):
            matched_depths[idx] = depth + 1
    return [idx for idx, depth in matched_depths.items() if depth == len(segments)]


def _extract_container_text(page: Outline, container_idx: int) -> str:
    """Join the text blocks of a container and its same-class siblings, prefixed by any headline just above them."""
    container = page.boxes[container_idx]
    included = {container_idx}
    sibling_key = (container.parent, container.tag, container.names or None)
    for idx, element in enumerate(page.boxes):
        if (
            element.parent,
            element.tag,
            element.names,
        ) == sibling_key or element.parent in included:
            included.add(idx)
    texts, headline = [], []
    for idx, text, _ in page.blocks:
        element = page.boxes[idx]
        if element.is_furniture:
            continue
        if idx in included:
            texts.append(text)
        elif not texts and not container.has_headline:
            headline = (
                [text]
                if element.tag == "h1"
                and _is_adjacent_headline(page, element, container)
                else []
            )
    return "\n".join(headline + texts) if texts else ""


def _is_adjacent_headline(
    page: Outline, headline: BlockElement, container: BlockElement
) -> bool:
    """Return whether the headline, or its wrapper element, is a sibling of the container.

    A wrapper directly under `body` does not count, because a headline there is the site name.
    """
    return container.parent in (
        headline.parent,
        page.boxes[headline.parent].parent or None,
    )


def _host_column() -> Column:
    return nullif(url_host(make_valid_utf8(col("url").cast("string"))), lit(""))


def _html_column() -> Column:
    return make_valid_utf8(coalesce(col("html").cast("string"), lit("")))
