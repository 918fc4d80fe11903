"""Extract the main text of web pages by inferring each host's template.

The method follows ExAlg (Arasu and Garcia-Molina, 2003). A token's occurrence vector holds its count
on each page of a host. Tokens that the site's template renders together share a vector and form an
equivalence class; text that merely recurs in articles does not. The template consists of the frequent
classes that are ordered and properly nested. The rest of a page is the slots between template tokens,
and the article is the slot with most of the prose (non-link text) that varies between pages. Markup
that identifies menus, adverts and comments is also used, because those slots vary too and because it
is the only signal available for hosts with few pages.

Occurrence vectors are aggregated as sums of hashes, so no task has to hold all pages of a host. No
task holds a host's full template either: pages with the same path nodes share a layout, and each
layout is joined only to the classes for those nodes.
"""

from __future__ import annotations

import functools
import json
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.llm.frames import (
    Materializer,
    add_arrow_columns,
    attach,
    scratch_tables,
    store,
    text_or_empty,
    unique_column_name,
)
from docklens.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    BoilerplateLevel,
    Page,
    PathNode,
)
from docklens.operators.lookup import join_lookup

# Minimum number of pages a template token must appear on, regardless of the host's total page count.
MIN_PAGES = 3

# An element contains the article if it holds more than this share of the surrounding unique prose.
_DOMINANT_SHARE = 0.6
# Below this share of prose, an article without a headline is treated as a teaser and a link-heavy block as a menu.
_MIN_PROSE_SHARE = 0.3
# Elements that can be part of an article but never its container.
_PROSE_TAGS = HEADING_TAGS | frozenset("p ul ol dl blockquote pre figure".split())

_MIN_PASSAGE_CHARS = 80
# Hashes are right-shifted by this many bits so that summing them over a host's pages does not overflow.
_SPARE_BITS = 20
_TOKENS_SCHEMA = """
    article bigint, headline bigint,
    tokens array<struct<token bigint, parent bigint, is_text boolean, count int, place int, prose int, slot_prose int>>
"""


def infer_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Infer the template of each ``host`` that has one, returning one row per equivalence class.

    Each class has its ``tokens`` in document order and its ``anchors``, the parent tokens outside
    the class. A token is an element or static text; for an element, ``prose`` is the mean number of
    unique prose characters in its slot. Pages that all show the same article yield no classes,
    since they give no evidence of which content is static.
    """
    with scratch_tables(pages.sparkSession) as materialize:
        return store(
            _build_equivalence_classes(
                _extract_token_occurrences(pages), min_pages, materialize
            )
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column to ``pages`` with the article text extracted from ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. If ``templates`` is omitted, it is inferred from ``pages``.

    Null or empty pages, and pages without an article, yield an empty string. Pages with no host or
    no host template are extracted from their own markup alone. There is no limit on page length or
    nesting depth. If two slots tie, both are included. Duplicate rows are kept and each gets its text.
    """
    page_col, layout_col, template_col = (
        unique_column_name(pages, name) for name in ("page", "layout", "template")
    )
    with scratch_tables(pages.sparkSession) as materialize:
        occurrences = materialize(_extract_token_occurrences(pages))
        classes = (
            _build_equivalence_classes(occurrences, MIN_PAGES, materialize)
            if templates is None
            else templates
        )
        node_tokens = F.sort_array(
            F.filter("tokens", lambda token: ~token["is_text"])["token"]
        )
        layouts = occurrences.withColumn("roles", node_tokens).withColumn(
            "layout", F.xxhash64("host", "roles")
        )
        joined_df = pages.withColumn(page_col, _page_key())
        joined_df = join_lookup(
            joined_df,
            layouts.select("page", "layout").distinct().toDF(page_col, layout_col),
            page_col,
            "url",
        )
        joined_df = join_lookup(
            joined_df,
            _group_classes_by_layout(classes, layouts, materialize).toDF(
                layout_col, template_col
            ),
            layout_col,
            "url",
        )
    return add_arrow_columns(
        joined_df, _extract_batch, "text string", text_or_empty("html"), template_col
    ).drop(page_col, layout_col, template_col)


def _extract_host() -> Column:
    return F.lower(
        F.regexp_extract(text_or_empty("url"), r"^[^/?#]*//(?:[^/?#]*@)?([^/?#]*)", 1)
    )


def _page_key() -> Column:
    return F.xxhash64(_extract_host(), text_or_empty("html"))


def _extract_token_occurrences(pages: DataFrame) -> DataFrame:
    keyed_pages = pages.select(
        _extract_host().alias("host"),
        _page_key().alias("page"),
        text_or_empty("html").alias("html"),
    )
    return add_arrow_columns(
        keyed_pages.filter("host != ''"), _tokenise_batch, _TOKENS_SCHEMA, "html"
    ).drop("html")


def _build_equivalence_classes(
    occurrences: DataFrame, min_pages: int, materialize: Materializer
) -> DataFrame:
    """Build the equivalence classes that contain markup. A class's tokens co-occur, so page size bounds its size."""
    tokens = _find_frequent_tokens(occurrences, min_pages, materialize)
    member = F.struct("is_text", "place", "token", "prose")
    parents = F.collect_set(F.when(~F.col("is_text"), F.col("parent")))
    classes = tokens.groupBy("host", "pages", "vector").agg(
        F.sort_array(F.collect_list(member)).alias("tokens"),
        F.array_except(parents, F.collect_set("token")).alias("anchors"),
        F.bool_or(~F.col("is_text")).alias("has_markup"),
    )
    return classes.filter("has_markup").select("host", "tokens", "anchors")


def _group_classes_by_layout(
    classes: DataFrame, layouts: DataFrame, materialize: Materializer
) -> DataFrame:
    """For each ``layout``, collect the classes whose first token is one of its path nodes into a JSON string."""
    first_token_key = F.xxhash64("host", F.col("tokens")[0]["token"]).alias("first")
    keyed_classes = materialize(classes.select(first_token_key, "tokens", "anchors"))
    layout_nodes = layouts.select(
        "layout", "host", F.explode("roles").alias("role")
    ).distinct()
    layout_classes = attach(
        layout_nodes,
        F.xxhash64("host", "role"),
        keyed_classes,
        "inner",
        salt_by="layout",
    )
    return layout_classes.groupBy("layout").agg(
        F.to_json(F.sort_array(F.collect_list(F.struct("tokens", "anchors"))))
    )


def _find_frequent_tokens(
    occurrences: DataFrame, min_pages: int, materialize: Materializer
) -> DataFrame:
    """Return each host's non-article tokens that appear on at least ``min_pages`` pages, with their ``vector``."""
    tokens = (
        occurrences.select("host", "page", "article", "headline", F.inline("tokens"))
        .groupBy("host", "token", "parent", "is_text")
        .agg(
            F.count("*").alias("pages"),
            F.sum(F.shiftright(F.xxhash64("page", "count"), _SPARE_BITS)).alias(
                "vector"
            ),
            F.avg("place").alias("place"),
            F.max("prose").alias("prose"),
            (F.min("article") != F.max("article")).alias("varied"),
            (F.min("headline") != F.max("headline")).alias("retitled"),
            F.sum("slot_prose").alias("slot_prose"),
        )
    )
    # Text that cannot be static only contributes to its slot's unique prose, counted once per distinct text.
    is_template_candidate = (F.col("pages") >= min_pages) & F.col("varied")
    token_stats = materialize(
        tokens.groupBy(
            "host",
            "parent",
            F.when(is_template_candidate, F.col("token")).alias("token"),
        ).agg(
            *(
                F.max(name).alias(name)
                for name in (
                    "is_text",
                    "pages",
                    "vector",
                    "place",
                    "retitled",
                    "slot_prose",
                )
            ),
            F.sum("prose").alias("prose"),
            F.sum(F.col("prose") * F.col("pages")).alias("printed"),
        )
    )
    slot_stats = token_stats.groupBy(F.xxhash64("host", "parent").alias("slot")).agg(
        F.sum("prose").alias("new_prose"), F.sum("printed").alias("slot_printed")
    )
    slot = F.when(F.col("is_text"), F.col("parent")).otherwise(F.col("token"))
    frequent_tokens = token_stats.filter("token is not null").withColumn("slot", slot)

    # Text tokens that fill most of a slot on their pages are a near-duplicate article if there are several and they
    # do not fill it entirely. They are an exact duplicate if they reach passage length, always have the same headline,
    # and the rest of the slot is mostly unique prose. Other text in their class, such as that headline, is flagged too.
    slot_window = Window.partitionBy("host", "slot", "vector", "is_text")
    unique_chars, total_chars = (
        F.sum(name).over(slot_window) for name in ("prose", "printed")
    )
    slot_share = F.try_divide(total_chars, "slot_prose")
    is_near_duplicate = (F.count("*").over(slot_window) > 1) & (slot_share < 1)
    is_rest_mostly_unique = F.col("new_prose") - unique_chars > 0.5 * (
        F.col("slot_printed") - total_chars
    )
    is_exact_duplicate = (
        (unique_chars >= _MIN_PASSAGE_CHARS)
        & ~F.col("retitled")
        & is_rest_mostly_unique
    )
    is_article = (
        F.col("is_text") & (slot_share > 0.5) & (is_near_duplicate | is_exact_duplicate)
    )
    return (
        attach(
            frequent_tokens,
            F.xxhash64("host", "slot"),
            materialize(slot_stats),
            salt_by="token",
        )
        .withColumn("is_article", F.coalesce(is_article, F.lit(False)))
        .withColumn(
            "is_article",
            F.bool_or("is_article").over(
                Window.partitionBy("host", "vector", "is_text")
            ),
        )
        .filter("not is_article")
        .withColumn("prose", F.coalesce(F.col("new_prose") / F.col("pages"), F.lit(0)))
    )


def _tokenise_batch(
    sources: pa.Array,
) -> tuple[list[int], list[int], list[list[tuple]]]:
    """Return each page's long-passage hash, headline hash and tokens. Pages with the same article share both hashes."""
    article_hashes = []
    headline_hashes = []
    tokens = []
    for page in map(Page, sources.to_pylist()):
        boilerplate = _find_boilerplate_nodes(page)
        passages = (
            block
            for block in page.blocks
            if block.prose >= _MIN_PASSAGE_CHARS and block.role not in boilerplate
        )
        article_hashes.append(sum(block.token for block in passages) % 2**63)
        headline_hashes.append(
            sum(block.token for block in page.blocks if block.role.tag == "h1") % 2**63
        )
        counts = Counter(block.token for block in page.blocks)
        distinct_blocks = {block.token: block for block in page.blocks}.values()
        slot_prose = Counter()
        for block in distinct_blocks:
            slot_prose[block.role] += block.prose
        tokens.append(
            [
                (
                    node.token,
                    node.parent and node.parent.token,
                    False,
                    node.count,
                    i,
                    0,
                    0,
                )
                for i, node in enumerate(page.roles)
            ]
            + [
                (
                    b.token,
                    b.role.token,
                    True,
                    counts[b.token],
                    i,
                    b.prose,
                    slot_prose[b.role],
                )
                for i, b in enumerate(distinct_blocks)
            ]
        )
    return article_hashes, headline_hashes, tokens


def _extract_batch(sources: pa.Array, templates: pa.Array) -> tuple[list[str]]:
    parse_template = functools.cache(lambda template: json.loads(template or "[]"))
    pages = zip(
        map(Page, sources.to_pylist()), map(parse_template, templates.to_pylist())
    )
    return (
        [
            "\n".join(block.text for block in _extract_article_blocks(page, classes))
            for page, classes in pages
        ],
    )


def _match_template_tokens(page: Page, classes: list[dict]) -> dict[int, float]:
    """Return unique prose length by token for the page's valid classes: complete, in order and nested in valid classes."""
    positions = {node.token: (False, index) for index, node in enumerate(page.roles)}
    for index, block in enumerate(page.blocks):
        positions.setdefault(block.token, (True, index))

    def is_ordered(members: list[dict]) -> bool:
        member_positions = [positions.get(member["token"]) for member in members]
        return None not in member_positions and all(
            first < second for first, second in pairwise(member_positions)
        )

    matched: dict[int, float] = {}
    pending = [eq_class for eq_class in classes if is_ordered(eq_class["tokens"])]
    while anchored := [
        eq_class
        for eq_class in pending
        if all(anchor in matched for anchor in eq_class["anchors"])
    ]:
        matched |= {
            member["token"]: member["prose"]
            for eq_class in anchored
            for member in eq_class["tokens"]
        }
        pending = [
            eq_class
            for eq_class in pending
            if eq_class["tokens"][0]["token"] not in matched
        ]
    return matched


def _extract_article_blocks(page: Page, classes: list[dict]) -> list[Block]:
    """Return the headline and the main container's blocks, excluding template text and boilerplate."""
    template = _match_template_tokens(page, classes) if classes else {}
    boilerplate = _find_boilerplate_nodes(page)
    candidates = [
        block
        for block in _drop_sibling_blocks(page)
        if block.token not in template and block.role not in boilerplate
    ]

    weights = Counter()
    headline_counts = Counter(
        block.role for block in candidates if block.role.tag == "h1"
    )
    for block in candidates:
        weights[block.role] = template.get(
            block.role.token, weights[block.role] + block.prose
        )
    container = _find_main_container(
        page, _roll_up_counts(page, weights), _roll_up_counts(page, headline_counts)
    )
    subtree = _select_subtrees(page, lambda node: node is container)

    body = [
        block
        for block in candidates
        if block.role in subtree
        and (container.kind == "article" or not _is_menu(block))
    ]
    if not body or any(block.role.tag == "h1" for block in body):
        return body
    return [
        block
        for block in candidates[: candidates.index(body[0])]
        if block.role.tag == "h1"
    ][-1:] + body


def _find_main_container(
    page: Page, weights: Counter, headline_counts: Counter
) -> PathNode:
    """Find the article's container, starting from a ``main`` or ``article`` node with enough content, or the root.

    Descend while a single child holds most of the prose and has no sibling paragraphs. If the child
    contains the headline, sibling record lists such as comments are excluded when computing its share.
    """
    container = page.roles[0]
    for kind in ("main", "article"):
        semantic_nodes = [
            node for node in page.roles if node.kind == kind and weights[node]
        ]
        # Teasers often use the article tag too, but are never marked as articles by an attribute.
        min_weight = _MIN_PROSE_SHARE * weights[container]
        candidates = [
            node
            for node in semantic_nodes
            if headline_counts[node] or node.tag != kind or weights[node] > min_weight
        ]
        container = max(
            candidates,
            key=lambda node: (headline_counts[node] > 0, weights[node]),
            default=container,
        )

    record_weights = Counter()
    for node in page.roles[:0:-1]:
        is_record = node.count > 1 and len(node.children) > 1 and node.tag != "section"
        record_weights[node] = weights[node] if is_record else record_weights[node]
        record_weights[node.parent] += record_weights[node]

    def compute_prose_share(child: PathNode) -> float:
        has_headline_and_body = headline_counts[child] and any(
            weights[n] and n.tag not in HEADING_TAGS for n in child.children.values()
        )
        excluded_weight = (
            record_weights[container] - record_weights[child]
            if has_headline_and_body
            else 0
        )
        return weights[child] / max(weights[container] - excluded_weight, 1)

    while container.kind != "article" and container.children:
        best_child = max(container.children.values(), key=compute_prose_share)
        has_paragraphs = container.parent and any(
            child.tag == "p" and weights[child] for child in container.children.values()
        )
        if (
            has_paragraphs
            or best_child.tag in _PROSE_TAGS
            or best_child.count > 1
            or compute_prose_share(best_child) <= _DOMINANT_SHARE
        ):
            break
        container = best_child
    return container


def _is_menu(block: Block) -> bool:
    return (
        block.prose < _MIN_PROSE_SHARE * len(block.text)
        and block.role.tag not in _PROSE_TAGS
    )


def _drop_sibling_blocks(page: Page) -> list[Block]:
    """Where articles or table cells share a path and only one has a headline, filter out the blocks of the others."""
    cumulative_prose = list(
        accumulate((block.prose for block in page.blocks), initial=0)
    )
    spans = {None: range(len(page.blocks))}
    for node in page.roles:
        span = node.titled[0] if len(node.titled) == 1 else range(0)
        is_dominant = (
            cumulative_prose[span.stop] - cumulative_prose[span.start]
            > _DOMINANT_SHARE * cumulative_prose[-1]
        )
        is_main_content = len(span) > 1 and (
            node.kind == "article" or node.kind == "td" and is_dominant
        )
        spans[node] = span if is_main_content else spans[node.parent]
    return [
        block for index, block in enumerate(page.blocks) if index in spans[block.role]
    ]


def _find_boilerplate_nodes(page: Page) -> set[PathNode]:
    """Return the subtrees marked as boilerplate, plus comments (articles nested in an article with its own text).

    Elements that wrap the main content are exempt. For an element marked only by a hint, such as the class
    ``sidebar-right``, a headline and most of the prose suffice, provided no headline or article remains outside.
    """
    root = page.roles[0]
    prose_counts = _count_prose_by_node(page, page.blocks)
    landmark_counts = _roll_up_counts(
        page, Counter(node for node in page.roles if node.kind in ("h1", "main"))
    )

    def is_boilerplate(node: PathNode) -> bool:
        return bool(node.furniture) and not (
            landmark_counts[node] == landmark_counts[root] > 0
            and prose_counts[node] > 0.9 * prose_counts[root]
        )

    def count_prose_excluding(nodes: set[PathNode]) -> Counter:
        return _count_prose_by_node(
            page,
            (
                block
                for block in page.blocks
                if block.role not in nodes and block.role.tag not in HEADING_TAGS
            ),
        )

    boilerplate = _select_subtrees(page, is_boilerplate)
    if not any(
        node.kind in ("h1", "article") and node not in boilerplate
        for node in page.roles
    ):
        wrapper_candidates = {
            node
            for node in boilerplate
            if node.furniture == BoilerplateLevel.HINTED and landmark_counts[node]
        }
        wrapped_prose = count_prose_excluding(
            _select_subtrees(
                page,
                lambda node: is_boilerplate(node) and node not in wrapper_candidates,
            )
        )
        wrappers = {
            node
            for node in wrapper_candidates
            if wrapped_prose[node] > _DOMINANT_SHARE * wrapped_prose[root]
        }
        boilerplate = _select_subtrees(
            page, lambda node: is_boilerplate(node) and node not in wrappers
        )

    article_nodes = _select_subtrees(page, lambda node: node.tag == "article")
    if nested_nodes := _select_subtrees(
        page, lambda node: node.tag == "article" and node.parent in article_nodes
    ):
        own_prose = count_prose_excluding(boilerplate | nested_nodes)
        content_nodes = _select_subtrees(
            page,
            lambda node: node.tag == "article"
            and own_prose[node] >= _MIN_PASSAGE_CHARS,
        )
        comments = {
            node
            for node in nested_nodes & content_nodes
            if node.tag == "article" and not node.titled
        }
        comments |= {
            node.parent
            for node in comments
            if not own_prose[node.parent] and not node.parent.titled
        }
        boilerplate |= _select_subtrees(page, comments.__contains__)
    return boilerplate


def _select_subtrees(
    page: Page, is_subtree_root: Callable[[PathNode], bool]
) -> set[PathNode]:
    selected = set()
    for node in page.roles:
        if node.parent in selected or is_subtree_root(node):
            selected.add(node)
    return selected


def _count_prose_by_node(page: Page, blocks: Iterable[Block]) -> Counter:
    """Count the prose characters of ``blocks`` in each node's subtree."""
    counts = Counter()
    for block in blocks:
        counts[block.role] += block.prose
    return _roll_up_counts(page, counts)


def _roll_up_counts(page: Page, counts: Counter) -> Counter:
    """Add each node's count to all of its ancestors, in place."""
    for node in page.roles[:0:-1]:
        if node in counts:
            counts[node.parent] += counts[node]
    return counts
