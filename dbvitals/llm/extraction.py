"""Extract the main text of web pages by inferring each host's template.

Tokens that a template emits together occur equally often on every page of a host (Arasu and
Garcia-Molina, 2003), so tokens are grouped into equivalence classes by occurrence vector. A class
is part of the template if it is frequent, contains markup, is consistently ordered, and nests within
the gaps of classes with higher support. The remaining gaps are the content slots, and the article
is the slot with the most prose across the host.

Occurrence vectors are never materialized. Each is represented by an XOR of hashes, so partial
aggregation handles hosts of any size. Only the template, which is about the size of a few pages, is
joined back to the pages.
"""

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbvitals.llm.frames import Columns, batched_column, run_with_cleanup, map_batches
from dbvitals.llm.markup import HEADING_TAGS, Page, PageParser, Role
from dbvitals.operators.skew import skew_aware_join
from dbvitals.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_TEXT_BLOCK_TYPE = (
    "struct<token: bigint, box: bigint, declared: boolean, prose: bigint>"
)
_PAGE_STRUCTURE_SCHEMA = (
    f"host string, tokens array<bigint>, texts array<{_TEXT_BLOCK_TYPE}>"
)
# Container scoring weights: the fraction inherited from child containers, and the multipliers for
# containers marked up as an article or as likely boilerplate.
_INHERITED, _DECLARED, _SUSPECT = 0.5, 4.0, 0.05


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for including an equivalence class in a template.

    A class must appear on at least two pages and on a `min_support` fraction of the host's pages,
    with consistent order and nesting on a `min_agreement` fraction of those. Text within an article
    is treated as boilerplate only if it appears on at least `min_fixed_pages` pages.
    """

    min_support: float = 0.1
    min_agreement: float = 0.9
    min_fixed_pages: int = 5


class TemplateEntry(NamedTuple):
    """A template token's class, that class's page count, and the mean prose of its slot."""

    class_id: int
    support: int
    prose: float


Template = Mapping[int, TemplateEntry]


def extract_main_text(
    pages_df: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Add the article `text` to each row of `pages_df` (`url`, `html`), one block per line.

    Character references are decoded, and whitespace within a block is collapsed. Null or empty
    pages and pages with no article produce an empty string. A page with no host, or the only page
    of its host, has no template and is scored on its own slots. Duplicate pages count once for
    template inference, but each gets its text. An existing `text` column is replaced, and all other
    columns are preserved.
    """
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    wrapped_df = pages_df.drop("text").select(
        F.struct("*").alias("row"), host.alias("host")
    )
    host_pages_df = wrapped_df.select("host", "row.html").dropna()
    templates_df = run_with_cleanup(
        pages_df.sparkSession, lambda: infer_templates(host_pages_df, settings)
    )

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        parser = PageParser()
        inputs = zip(batch["text"].to_pylist(), _iter_templates(batch), strict=True)
        return {
            "text": [
                extract_page_text(parser.read(html), template)
                for html, template in inputs
            ]
        }

    extra_columns = {name: F.col(name) for name in ("host", "template")}
    extracted = batched_column(
        extract_batch, "text string", F.col("row.html"), **extra_columns
    )
    with_template_df = skew_aware_join(wrapped_df, templates_df, ["host"], "left")
    return with_template_df.select("row.*", extracted["text"].alias("text"))


def infer_templates(pages_df: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Infer a `template` per `host` from `pages_df` (`host`, `html`), omitting hosts with none."""
    structures_df = map_batches(
        pages_df, _parse_page_structures, _PAGE_STRUCTURE_SCHEMA, ["html"]
    )
    structures_df = materialize(
        structures_df.withColumn("page", F.xxhash64("tokens")).dropDuplicates(
            ["host", "page"]
        )
    )
    frequent_df = materialize(
        _find_frequent_tokens(structures_df, settings.min_support)
    )
    candidates_df = materialize(
        frequent_df.groupBy("host").agg(_collect_template(F.lit(0.0)))
    )

    with_candidates_df = skew_aware_join(
        structures_df.select("host", "tokens"), candidates_df, ["host"]
    )
    orderings_df = map_batches(
        with_candidates_df, _orders, "host string, class_id bigint, order bigint", []
    )
    ordering_counts_df = orderings_df.groupBy("host", "class_id", "order").count()
    agreement_df = ordering_counts_df.groupBy("host", "class_id").agg(
        F.max("count").alias("agreeing")
    )
    valid_df = materialize(
        frequent_df.join(agreement_df, ["host", "class_id"]).filter(
            F.col("agreeing") >= settings.min_agreement * F.col("support")
        )
    )

    return (
        _with_slot_stats(valid_df, structures_df, settings)
        .groupBy("host")
        .agg(_collect_template(F.col("prose")))
    )


def _with_slot_stats(
    valid_df: DataFrame, structures_df: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the template tokens, each with the mean `prose` of the slot it opens.

    Articles can share lines, and a host may consist mostly of copies of one article. Repeated text
    next to variable content is therefore boilerplate only if it appears on enough pages and has less
    prose than that content. For text in its own container, either condition is sufficient.
    """
    join_keys = ["host", "token"]
    containers_df = valid_df.select("host", F.col("token").alias("box"))
    blocks_df = skew_aware_join(
        structures_df.select("host", F.inline("texts")), containers_df, ["host", "box"]
    )
    blocks_df = skew_aware_join(blocks_df, valid_df, join_keys, "left")
    template_token = F.when(F.col("support").isNotNull(), F.col("token")).alias("token")
    total_prose = F.sum("prose").alias("prose")
    totals_df = blocks_df.groupBy(
        "host", "box", template_token, "support", "declared"
    ).agg(total_prose)

    is_variable = F.col("token").isNull()
    container_window = Window.partitionBy("host", "box")
    variable_prose = F.sum(F.when(is_variable, F.col("prose")).otherwise(0))
    repeated_prose = F.sum("prose").over(container_window) - variable_prose.over(
        container_window
    )
    has_enough_pages = F.col("support") >= settings.min_fixed_pages
    is_standalone = (variable_prose.over(container_window) == 0) & ~F.col("declared")
    is_boilerplate = F.when(
        is_standalone,
        has_enough_pages
        | (repeated_prose < variable_prose.over(Window.partitionBy("host"))),
    ).otherwise(
        has_enough_pages & (repeated_prose < variable_prose.over(container_window))
    )
    classified_df = materialize(
        totals_df.withColumn("fixed", ~is_variable & is_boilerplate)
    )

    content_df = classified_df.filter("NOT fixed")
    slots_df = content_df.groupBy("host", F.col("box").alias("token")).agg(total_prose)
    tokens_df = valid_df.join(content_df, join_keys, "left_anti").join(
        slots_df, join_keys, "left"
    )
    return tokens_df.withColumn(
        "prose", F.coalesce("prose", F.lit(0)) / F.col("occurrences")
    )


def _collect_template(prose: Column) -> Column:
    """Aggregate a host's tokens into a `template` array.

    The size is bounded by 1 / min_support times the host's mean number of tokens per page.
    """
    entry = F.struct("token", "class_id", "support", prose.alias("prose"))
    return F.collect_list(entry).alias("template")


def _iter_templates(batch: pa.RecordBatch) -> Iterator[Template]:
    cache: dict[str, Template] = {}
    for host, entries in zip(batch["host"].to_pylist(), batch["template"], strict=True):
        if host not in cache:
            cache[host] = {
                entry.pop("token"): TemplateEntry(**entry)
                for entry in entries.as_py() or []
            }
        yield cache[host]


def _parse_page_structures(batch: pa.RecordBatch) -> Columns:
    def get_text_blocks(page: Page) -> list[tuple]:
        return [
            (token, role.box.token, role.article is role.box, prose)
            for role, token, _, prose in page.blocks
        ]

    pages = list(map(PageParser().read, batch["html"].to_pylist()))
    return {
        "host": batch["host"],
        "tokens": [page.tokens for page in pages],
        "texts": list(map(get_text_blocks, pages)),
    }


def _find_frequent_tokens(structures_df: DataFrame, min_support: float) -> DataFrame:
    """Return each frequent token with its `class_id`, the hash of its occurrence vector."""
    repartitioned_df = structures_df.select("host", "page", "tokens").repartition(
        "page"
    )
    page_tokens_df = repartitioned_df.select(
        "host", "page", F.explode("tokens").alias("token")
    )
    token_stats_df = (
        page_tokens_df.groupBy("host", "page", "token")
        .count()
        .groupBy("host", "token")
        .agg(
            F.bit_xor(F.xxhash64("page", "count")).alias("class_id"),
            F.count("*").alias("support"),
            F.sum("count").alias("occurrences"),
        )
    )
    page_counts_df = structures_df.groupBy("host").agg(F.count("*").alias("pages"))
    repeated_df = token_stats_df.filter("support > 1").join(page_counts_df, "host")
    return repeated_df.filter(F.col("support") >= min_support * F.col("pages")).drop(
        "pages"
    )


def _orders(batch: pa.RecordBatch) -> list[tuple]:
    pages = zip(
        batch["host"].to_pylist(), batch["tokens"], _iter_templates(batch), strict=True
    )
    return [
        (host, *class_ordering)
        for host, tokens, candidates in pages
        for class_ordering in find_nested_classes(
            tokens.values.to_numpy().tolist(), candidates
        )
    ]


def find_nested_classes(
    tokens: list[int], candidates: Template
) -> Iterator[tuple[int, int]]:
    """Yield the id and token order hash of each equivalence class that is valid on a page.

    Classes are nested in descending order of support. Each occurrence of a class must have the same
    token order and fit within a single gap between previously accepted tokens.
    """
    positions_by_class = defaultdict(list)
    for pos, token in enumerate(tokens):
        if entry := candidates.get(token):
            positions_by_class[-entry.support, entry.class_id].append(pos)
    accepted: list[int] = []
    for key, positions in sorted(
        positions_by_class.items(), key=lambda item: (item[0][0], item[1][0])
    ):
        class_tokens = [tokens[pos] for pos in positions]
        order = list(dict.fromkeys(class_tokens))
        has_markup = any(token & 1 for token in order)
        if not has_markup or class_tokens != order * (len(positions) // len(order)):
            continue
        spans = zip(
            positions[:: len(order)],
            positions[len(order) - 1 :: len(order)],
            strict=True,
        )
        if all(
            bisect(accepted, first) == bisect(accepted, last) for first, last in spans
        ):
            accepted = sorted(accepted + positions)
            yield key[1], hash(tuple(order))


def extract_page_text(page: Page, template: Template) -> str:
    """Return the main slot's text, excluding boilerplate elements, template text and link lists."""
    main_slot = _find_main_slot(page, template)
    if main_slot is None:
        return ""
    subtree = {main_slot}
    for role in page.roles:
        if role.parent in subtree:
            subtree.add(role)
    prose_roles = {block.role for block in page.blocks if block.prose}

    def is_article_content(role: Role) -> bool:
        is_boilerplate = (
            role.furniture is not None and role.furniture.depth > main_slot.depth
        )
        is_direct_text = role.parent is main_slot and (
            role.tag == "p" or role.tag in HEADING_TAGS
        )
        return not is_boilerplate and (role in prose_roles or is_direct_text)

    article_roles = set(filter(is_article_content, subtree))
    content_blocks = (block for block in page.blocks if block.token not in template)
    return "\n".join(
        block.text for block in content_blocks if block.role in article_roles
    )


def _find_main_slot(page: Page, template: Template) -> Role | None:
    """Find the main content container by prose score.

    Containers in the template use the host's mean prose, and the rest use the prose on this page.
    """
    scores: dict[Role, float] = {}
    for block in page.blocks:
        if block.token not in template:
            container = block.role.box
            scores[container] = (
                scores.get(container, 0) + block.prose / page.roles[container]
            )
    containers = [role for role in page.roles if role.box is role]
    scores |= {
        container: template[container.token].prose
        for container in containers
        if container.token in template
    }
    has_article = any(
        container.article is container and not container.furniture
        for container in containers
    )

    main_slot, best_score = None, 0.0
    for container in reversed(containers):
        if (
            container.ruled_out
            or container.furniture is container
            or (container.furniture and has_article)
        ):
            continue
        score = scores.get(container, 0)
        if container.parent:
            scores[container.parent.box] = (
                scores.get(container.parent.box, 0) + _INHERITED * score
            )
        score *= (_DECLARED if container.article else 1) * (
            _SUSPECT if container.furniture else 1
        )
        if score > best_score:
            main_slot, best_score = container, score
    return main_slot and _expand_to_headline(main_slot, page)


def _expand_to_headline(container: Role, page: Page) -> Role:
    """Expand to the enclosing article, then to the parent container if it has the missing h1."""
    if container.article and container.article.furniture is container.furniture:
        container = container.article
    h1_containers = {block.role.box for block in page.blocks if block.role.tag == "h1"}
    parent = container.parent and container.parent.box
    return (
        parent
        if container not in h1_containers
        and parent in h1_containers
        and parent.depth > 1
        else container
    )
