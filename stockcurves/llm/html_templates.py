"""Extract the main text of web pages by inferring site templates (Arasu and Garcia-Molina, 2003).

A token is a role or a text block within a role. Its occurrence vector holds its count on each page
of its host. Tokens generated by the same part of a template have equal vectors, and so form an
equivalence class. The valid classes, nested like their elements, make up the template, and any
remaining variable text is a slot.

Vectors are compared by a randomly weighted sum over pages, which supports partial aggregation. A
host's pages therefore never need to be in one partition, however many there are.

Null ``html`` is treated as empty, and pages without a host are grouped as one site. If a host has
no template, extraction falls back to each page's own markup. Every input row produces one output
row, even if its id is null or duplicated, and empty input produces empty output. Ties between
equally weighted slots go to the first. Other columns are ignored.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    least,
    length,
    lit,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from stockcurves.errors import require_columns
from stockcurves.llm.batches import slice_batches
from stockcurves.llm.documents import (
    KEY_BYTES,
    broadcast_if_small,
    set_default_arrow_batch_size,
    text_or_empty,
)
from stockcurves.llm.html_blocks import parse_page, hash_token
from stockcurves.llm.main_text import Template, main_text
from stockcurves.llm.urls import url_host
from stockcurves.operators.balance import skew_join
from stockcurves.workspace import checkpointed, materialize

Batches = Iterator[pa.RecordBatch]

# Above this template size, each page is joined only to the template tokens that it uses.
WHOLE_TEMPLATE_TOKENS = 2000

_OCCURRENCE_COLUMNS = [
    "site",
    "page",
    "token",
    "parent",
    "is_text",
    "times",
    "position",
    "chars",
]
_PARSE_BYTES = 2 << 20


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` (empty if none) and ``n_chars``.

    ``templates`` is a stored result of ``deduce_templates``, inferred from ``pages`` if omitted.
    """
    if templates is None:
        templates = deduce_templates(pages)
    pages, templates = _add_join_scope(_with_site_key(pages), templates)
    scope_templates = checkpointed(
        templates.groupBy("scope").agg(
            expr(
                "collect_list(struct(token, is_text, is_record, slot_chars, pages)) template"
            )
        )
    )
    scope_templates = broadcast_if_small(
        scope_templates, KEY_BYTES * (1 + size("template"))
    )
    return (
        skew_join(pages, scope_templates, ["scope"], "left")
        .mapInArrow(_extract_texts, "page_id long, url string, text string")
        .withColumn("n_chars", length("text").cast("long"))
    )


def deduce_templates(
    pages: DataFrame, min_share: float = 0.1, min_support: int = 8
) -> DataFrame:
    """Infer a template for each ``site`` (host hash), with one row per role and constant text.

    Each row has the ``token``, its ``pages`` count, its ``parent`` role, its ``class_id`` if the
    class is valid, and the enclosing ``parent_class``. Role rows also have ``slot_chars``, the mean
    length of variable text per page, and a flag for repeated records.

    Every token on at least two distinct pages is considered, so a host's template covers all of its
    layouts. Constant text may share a role with variable text only if it appears on at least
    ``min_support`` pages. A class with no slots may be a quotation shared by a few articles, so its
    text is constant only if it appears on ``min_support`` pages or ``min_share`` of the host's pages.
    """
    occurrences = materialize(_tokenize_pages(_with_site_key(pages)))
    shared_tokens = checkpointed(_add_parent_stats(_find_shared_tokens(occurrences)))
    valid_classes = _find_valid_classes(shared_tokens, occurrences).withColumn(
        "is_valid", lit(True)
    )

    def over_role(aggregate: str) -> str:
        return f"{aggregate} OVER (PARTITION BY site, if(is_text, parent, token))"

    has_slot = F.max("slot_chars").over(Window.partitionBy("site", "class_id")) > 0
    is_frequent = col("pages") >= least(lit(min_support), min_share * col("site_pages"))
    return checkpointed(
        shared_tokens.join(valid_classes, "class_id", "left")
        .filter("NOT is_text OR is_valid AND (is_own OR NOT parent_varies)")
        .selectExpr(
            "*",
            f"{over_role('sum(if(is_text AND is_valid, chars, 0))')} AS constant_chars",
            f"{over_role('sum(if(is_text, 0, chars))')} AS role_chars",
        )
        .withColumn(
            "slot_chars", expr("if(is_text, 0, (chars - constant_chars) / pages)")
        )
        .withColumn("is_record", _is_record())
        .withColumn("is_borne_out", has_slot | is_frequent)
        .withColumn("class_id", when(col("is_valid"), col("class_id")))
        .filter(
            "NOT is_text OR is_valid AND is_borne_out AND (constant_chars = role_chars"
            f" OR is_own AND pages >= {min_support} AND 2 * constant_chars < role_chars)"
        )
        .select(
            "site",
            "token",
            "parent",
            "is_text",
            "class_id",
            "parent_class",
            "slot_chars",
            "is_record",
            "pages",
        )
    )


def _with_site_key(pages: DataFrame) -> DataFrame:
    pages = require_columns(pages, ["page_id", "url", "html"], "pages")
    set_default_arrow_batch_size(pages.sparkSession)
    url = col("url").cast("string")
    return pages.select(
        col("page_id").cast("long"),
        url,
        text_or_empty("html").alias("html"),
        xxhash64(url_host(url)).alias("site"),
    )


def _add_join_scope(
    pages: DataFrame, templates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add the ``scope`` join key to both inputs: the site, or the page if the template is large.

    A page only looks up its own tokens, so the extracted text is the same with either key.
    """
    site_key = col("site")
    page_key = xxhash64("site", xxhash64("html"))
    template_sizes = templates.groupBy("site").agg(count("*").alias("tokens"))
    large_sites = checkpointed(
        template_sizes.filter(col("tokens") > WHOLE_TEMPLATE_TOKENS)
    )
    if large_sites.isEmpty():
        return pages.withColumn("scope", site_key), templates.withColumn(
            "scope", site_key
        )

    large_sites, is_small = broadcast_if_small(large_sites, KEY_BYTES), isnull("tokens")
    pages, templates = (
        skew_join(df, large_sites, ["site"], "left") for df in (pages, templates)
    )
    page_tokens = _tokenize_pages(pages.filter(~is_small)).selectExpr(
        "token", "xxhash64(site, page) AS scope"
    )
    page_templates = skew_join(
        page_tokens,
        broadcast_if_small(templates.filter(~is_small), KEY_BYTES),
        ["token"],
    )
    return (
        pages.withColumn("scope", when(is_small, site_key).otherwise(page_key)).drop(
            "tokens"
        ),
        templates.filter(is_small)
        .withColumn("scope", site_key)
        .unionByName(page_templates),
    )


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    return pages.select("site", xxhash64("html").alias("page"), "html").mapInArrow(
        _extract_occurrences, ", ".join(f"{name} long" for name in _OCCURRENCE_COLUMNS)
    )


def _find_shared_tokens(occurrences: DataFrame) -> DataFrame:
    """Return multi-page tokens with ``pages`` and ``total`` counts and their vector's ``class_id``."""
    return checkpointed(
        occurrences.groupBy(
            "site", "token", "parent", (col("is_text") == 1).alias("is_text")
        )
        .agg(
            count("*").alias("pages"),
            F.sum("times").alias("total"),
            F.sum(col("times") * shiftright("page", 40)).alias("vector"),
            F.sum("chars").alias("chars"),
            (F.min("page") != F.max("page")).alias("on_different_pages"),
        )
        .filter("on_different_pages")
        .withColumn("class_id", xxhash64("site", "vector", "pages", "total"))
    )


def _add_parent_stats(tokens: DataFrame) -> DataFrame:
    """Add the site's page count and the parent role's statistics to each token.

    ``parent_varies`` is true if some of the parent's text occurs on only one page. ``is_own`` is
    true unless the token is text whose role also occurs on pages without that text.
    """
    site_stats = tokens.filter("parent IS NULL").selectExpr(
        "site", "pages AS site_pages"
    )
    parent_stats = checkpointed(
        tokens.groupBy(expr("if(is_text, parent, token)").alias("role"))
        .agg(
            expr("max(if(is_text, NULL, class_id)) AS parent_class"),
            expr("max(pages) AS parent_pages"),
            expr("sum(if(is_text, -chars, chars)) > 0 AS parent_varies"),
        )
        .withColumnRenamed("role", "parent")
    )
    tokens = skew_join(tokens, broadcast_if_small(site_stats, KEY_BYTES), ["site"])
    tokens = skew_join(
        tokens, broadcast_if_small(parent_stats, KEY_BYTES), ["parent"], "left"
    )
    return tokens.withColumn("is_own", expr("NOT is_text OR pages = parent_pages"))


def _find_valid_classes(shared_tokens: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the equivalence classes that a template could have generated.

    A valid class has an element and at least one other token, in the same order on most pages. Text
    in a role that also occurs without the class indicates a shared article, unless the class is a
    layout: its own roles hold more variable text than it contributes to such roles that vary.
    """

    def over_class(aggregate: str) -> Column:
        return expr(f"{aggregate} OVER (PARTITION BY class_id)")

    variable_chars = over_class(
        "sum(CASE WHEN NOT is_text THEN chars WHEN is_own THEN -chars END)"
    )
    external_chars = over_class("sum(if(NOT is_own AND parent_varies, chars, 0))")
    candidates = shared_tokens.withColumn(
        "nests",
        (over_class("count_if(is_own)") > 1)
        & over_class("any(NOT is_text)")
        & (over_class("every(is_own)") | (variable_chars > external_chars)),
    )
    candidates = checkpointed(candidates.filter("nests").select("token", "class_id"))
    token_order = array_sort(collect_set(struct("position", "token")))["token"]
    return (
        skew_join(occurrences, broadcast_if_small(candidates, KEY_BYTES), ["token"])
        .groupBy("class_id", "page")
        .agg(xxhash64(token_order).alias("order"))
        .groupBy("class_id", "order")
        .count()
        .groupBy("class_id")
        .agg(expr("2 * max(count) > sum(count) AS is_ordered"))
        .filter("is_ordered")
        .select("class_id")
    )


def _is_record() -> Column:
    """Flag roles in a repeated class that wraps multiple slots, such as a user comment."""
    class_window = Window.partitionBy("site", "class_id")
    slot_count = count_if(col("slot_chars") > 0).over(class_window)
    has_nested_role = bool_or(expr("NOT is_text AND parent_class <=> class_id")).over(
        class_window
    )
    return (
        expr("is_valid IS NOT NULL AND NOT is_text AND total > pages")
        & has_nested_role
        & (slot_count > 1)
    )


def _extract_occurrences(batches: Batches) -> Batches:
    """Emit one row per page and distinct token, with its first position and non-link text length."""
    for batch in slice_batches(batches, "html", _PARSE_BYTES):
        rows = []
        for site, page_hash, markup in zip(*batch.to_pydict().values()):
            page = parse_page(markup, site)
            blocks_by_token = {}
            role_chars = dict.fromkeys(page.roles, 0)
            for block in page.blocks:
                blocks_by_token.setdefault(
                    hash_token(block.role, block.text), []
                ).append(block)
                role_chars[block.role] += block.unlinked_chars
            for role, role_info in page.roles.items():
                stats = role_info.count, role_info.position, role_chars[role]
                rows.append((site, page_hash, role, role_info.parent, 0, *stats))
            for token, (first, *duplicates) in blocks_by_token.items():
                chars = first.unlinked_chars + sum(
                    block.unlinked_chars for block in duplicates
                )
                stats = 1 + len(duplicates), first.position, chars
                rows.append((site, page_hash, token, first.role, 1, *stats))
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*rows)], _OCCURRENCE_COLUMNS
        )


def _extract_texts(batches: Batches) -> Batches:
    for input_batch in batches:
        template_cache = {}
        for batch in slice_batches([input_batch], "html", _PARSE_BYTES):
            texts = []
            for i, (site, scope, markup) in enumerate(
                zip(*(batch[name].to_pylist() for name in ["site", "scope", "html"]))
            ):
                if scope not in template_cache:
                    template_cache[scope] = _build_template(
                        batch["template"][i].as_py() or []
                    )
                texts.append(main_text(parse_page(markup, site), template_cache[scope]))
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
            )


def _build_template(rows: list[dict]) -> Template:
    return Template(
        fixed=frozenset(row["token"] for row in rows if row["is_text"]),
        slots={row["token"]: row["slot_chars"] for row in rows if not row["is_text"]},
        records=frozenset(row["token"] for row in rows if row["is_record"]),
        pages={row["token"]: row["pages"] for row in rows},
    )
