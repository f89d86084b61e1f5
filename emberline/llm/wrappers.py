"""Extract the main text of web pages using per-host wrapper induction.

1. Group pages by host and layout. A layout's smallest page becomes its template if the layout has
   enough pages to compare or is the most common on its host.
2. Align each distinct page with its template and vote on the template's nodes: which text nodes
   match, and which node holds most of the page's variable text. Pages with the same article as the
   template are skipped, or a heavily duplicated article would be classified as constant.
3. Mark text shared by nearly all pages as constant. The top-voted node is the content slot.
4. Extract each page's text from the content slot, excluding constant text and boilerplate. If its
   layout has no template, fall back to the page's densest region and use the host's most common
   layout only to identify constant text.

Menus, ads and comments often vary as much as articles. They are never treated as content if they
are marked up as such or consist of links. Each page is compared with only one template, and votes
are partially aggregated before the shuffle, so the cost per page does not grow with host size.
"""

import pickle
from collections import Counter
from collections.abc import Callable, Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from emberline.llm.alignment import align
from emberline.llm.dom import PARAGRAPH_TAGS, TEXT, Tree, parse
from emberline.llm.frames import Batches, slice_batches, with_join_hint, stored
from emberline.workspace import release

# Text is constant if at least this fraction of the other pages has it in the same position.
MIN_CONSTANT_FRACTION = 0.9
# Require this many other pages to drop text inside the content slot: two articles may share a line.
MIN_SUPPORTING_PAGES = 3
# Weight multiplier for text inside an <article> or <main> element.
DECLARED_WEIGHT = 10
# Weight multiplier for the headline's container, since comments may be longer than the article.
HEADLINE_WEIGHT = 3

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_SHAPE_SCHEMA = (
    "host STRING, layout BIGINT, digest BIGINT, tree STRUCT<labels: ARRAY<STRING>,"
    " parents: ARRAY<INT>, digests: ARRAY<BIGINT>, sizes: ARRAY<INT>, furniture: ARRAY<BOOLEAN>>"
)
_PARSED_SCHEMA = "host STRING, layout BIGINT, page_id BIGINT, url STRING, parsed BINARY"
_PAGES_PER_BATCH = 256


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return a materialised table with a `wrapper` per `host` and `layout` that has a template."""

    def fingerprint_pages(batch: pa.RecordBatch) -> Iterator[tuple]:
        for host, html in zip(
            batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True
        ):
            tree, _ = parse(html)
            if text_nodes := tree.prose():
                yield host, _hash_layout(tree), _digest(
                    [tree.digests[node] for node in text_nodes]
                ), tree

    def compute_votes(batch: pa.RecordBatch) -> Iterator[tuple]:
        rows = batch.select(["host", "tree"]).to_pylist()
        for row, wrapper in zip(rows, _iter_row_wrappers(batch), strict=True):
            host, page = row["host"], Tree(**row["tree"])
            template = Tree(**wrapper["tree"])
            node_to_slot = align(page, template)
            shared_nodes = _find_matching_text_nodes(page, template, node_to_slot)
            variable_nodes = [node for node in page.prose() if node not in shared_nodes]
            if variable_nodes and not _is_duplicate_article(page, shared_nodes):
                content_slot = node_to_slot.get(
                    _find_densest_region(page, variable_nodes)
                )
                yield host, wrapper["layout"], content_slot, [
                    node_to_slot[node] for node in shared_nodes
                ]

    pages_with_host = (
        _with_host(pages).where(F.col("host") != "").select("host", "html")
    )
    page_trees = _map_batches(
        pages_with_host, fingerprint_pages, _SHAPE_SCHEMA
    ).groupBy("host", "layout", "digest")
    page_trees = stored(page_trees.agg(F.min("tree").alias("tree")))
    templates = stored(_select_templates(page_trees))
    # Pages with a different layout vote only if the template's own layout has too few pages.
    is_same_layout = F.col("layout") == F.col("wrapper.layout")
    joined_df = _join_wrappers(page_trees, _pack_wrappers(templates))
    joined_df = joined_df.where(
        is_same_layout | (F.col("wrapper.pages") <= MIN_SUPPORTING_PAGES)
    )
    votes = _map_batches(
        joined_df,
        compute_votes,
        "host STRING, layout BIGINT, content INT, shared ARRAY<INT>",
    )
    wrappers = stored(
        _pack_wrappers(
            templates.join(_aggregate_votes(votes), ["host", "layout"], "left")
        )
    )
    release(page_trees, templates)
    return wrappers


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the main `text` of the full `html`, and `n_chars` for each page.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    Null or empty HTML yields empty text. A page with no host, or no other distinct page on its
    host, has no constant text and uses its own densest region as the content slot. Duplicate pages
    vote once and get the same text, and each revision of an article keeps its full text. Ties go to
    the earlier node. Ids may be null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """

    def parse_pages(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in batch.to_pylist():
            page, texts = parse(row["html"])
            # Parsing is the most expensive step, so carry the serialised result through the join.
            parsed = pickle.dumps(
                (tuple(page), {node: texts[node] for node in page.prose()})
            )
            yield row["host"], _hash_layout(page), row["page_id"], row["url"], parsed

    def extract_texts(batch: pa.RecordBatch) -> Iterator[tuple]:
        rows = batch.select(["page_id", "url", "parsed"]).to_pylist()
        for row, wrapper in zip(rows, _iter_row_wrappers(batch), strict=True):
            fields, texts = pickle.loads(row["parsed"])
            content_nodes = _extract_content_runs(Tree(*fields), wrapper)
            yield row["page_id"], row["url"], " ".join(
                texts[node] for node in content_nodes
            )

    joined_df = _join_wrappers(
        _map_batches(_with_host(pages), parse_pages, _PARSED_SCHEMA), wrappers
    )
    texts = _map_batches(
        joined_df, extract_texts, "page_id BIGINT, url STRING, text STRING"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)).alias("host")
    return pages.select(host, F.col("page_id").cast("long"), "url", "html")


def _select_templates(page_trees: DataFrame) -> DataFrame:
    """Select the smallest `tree` per layout that has enough pages or is its host's most common."""
    smallest_tree = F.min_by("tree", F.struct(F.size("tree.labels"), "digest")).alias(
        "tree"
    )
    layouts = page_trees.groupBy("host", "layout").agg(
        F.count("*").alias("pages"), smallest_tree
    )
    most_common_layout = F.min_by("layout", F.struct(-F.col("pages"), "layout")).alias(
        "layout"
    )
    top_layouts = layouts.groupBy("host").agg(
        most_common_layout, F.lit(True).alias("commonest")
    )
    return (
        layouts.join(top_layouts.hint("shuffle_hash"), ["host", "layout"], "left")
        .fillna({"commonest": False})
        .where(F.col("commonest") | (F.col("pages") > MIN_SUPPORTING_PAGES))
    )


def _aggregate_votes(votes: DataFrame) -> DataFrame:
    """Return each template's voting page count (`witnesses`), `constant` nodes and `content` slot.

    `content` is null if more pages have their text outside the template than in any single node.
    """

    def make_vote(kind: str, slot: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), slot.alias("slot"))

    page_votes = F.array_append(
        F.transform("shared", lambda slot: make_vote("shared", slot)),
        make_vote("content", F.col("content")),
    )
    slot = F.col("slot")
    count = F.col("count")
    is_content_vote = F.col("kind") == "content"
    rank_key = F.when(is_content_vote, F.struct(count, -slot))
    constant_slots = F.filter(
        "shared",
        lambda entry: entry["count"] >= MIN_CONSTANT_FRACTION * F.col("witnesses"),
    )
    return (
        votes.select("host", "layout", F.inline(page_votes))
        .groupBy("host", "layout", "kind", "slot")
        .count()
        .groupBy("host", "layout")
        .agg(
            F.sum(F.when(is_content_vote, count)).alias("witnesses"),
            F.max_by(slot, rank_key).alias("content"),
            F.collect_list(F.when(~is_content_vote, F.struct(slot, count))).alias(
                "shared"
            ),
        )
        .select(
            "host",
            "layout",
            "witnesses",
            "content",
            constant_slots["slot"].alias("constant"),
        )
    )


def _pack_wrappers(templates: DataFrame) -> DataFrame:
    fields = [name for name in templates.columns if name not in ("host", "commonest")]
    return templates.select(
        "host", "layout", "commonest", F.struct(*fields).alias("wrapper")
    )


def _join_wrappers(df: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join `wrapper` on `host` and `layout`, falling back to the host's most common layout."""
    layout_wrappers = _broadcast_if_small(wrappers.select("host", "layout", "wrapper"))
    fallback_wrappers = _broadcast_if_small(
        wrappers.where("commonest").select("host", "wrapper")
    )
    return (
        df.join(layout_wrappers, ["host", "layout"], "left")
        .join(fallback_wrappers.withColumnRenamed("wrapper", "spare"), "host", "left")
        .select(*df.columns, F.coalesce("wrapper", "spare").alias("wrapper"))
    )


def _broadcast_if_small(wrappers: DataFrame) -> DataFrame:
    return with_join_hint(wrappers, row_bytes=2 * F.length(F.to_json("wrapper")))


def _map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to small Arrow batches of `df` and return the yielded tuples as a DataFrame."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def apply(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _PAGES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(func(batch)), row_type)
            )

    return df.mapInArrow(apply, schema)


def _iter_row_wrappers(batch: pa.RecordBatch) -> Iterator[dict | None]:
    """Yield each row's wrapper, decoding it only once per host and layout."""
    cache = {}
    keys = zip(batch["host"].to_pylist(), batch["layout"].to_pylist(), strict=True)
    for key, wrapper in zip(keys, batch["wrapper"], strict=True):
        if key not in cache:
            cache[key] = wrapper.as_py()
        yield cache[key]


def _digest(values: list) -> int:
    return xxh64_intdigest(repr(values).encode()) >> 1


def _hash_layout(page: Tree) -> int:
    """Hash the distinct parent-child label pairs of a page's containers, excluding boilerplate."""
    edges = {
        (page.labels[page.parents[node]], label)
        for node, label in enumerate(page.labels)
        if label != TEXT
        and not page.furniture[node]
        and page.tag(node) not in PARAGRAPH_TAGS
    }
    return _digest(sorted(edges))


def _find_matching_text_nodes(
    page: Tree, template: Tree, node_to_slot: dict[int, int]
) -> set[int]:
    pairs = node_to_slot.items()
    return {
        node
        for node, slot in pairs
        if page.digests[node] == template.digests[slot] != 0
    }


def _is_duplicate_article(page: Tree, shared_nodes: set[int]) -> bool:
    """Return whether `shared_nodes` covers every heading and most of the page's article text."""
    if not shared_nodes:
        return False
    text_nodes = page.prose()
    region = _find_densest_region(page, text_nodes)
    parent_tags = {node: page.tag(page.parents[node]) for node in text_nodes}
    region_nodes = [node for node in text_nodes if region in page.ancestors(node)]
    is_article = page.tag(region) == "article" or any(
        parent_tags[node] == "h1" for node in region_nodes
    )
    headings = [node for node in text_nodes if parent_tags[node] == "h1"]
    headings += [node for node in region_nodes if parent_tags[node] in ("h2", "h3")]
    net_shared_size = sum(
        page.sizes[node] if node in shared_nodes else -page.sizes[node]
        for node in region_nodes
    )
    return is_article and shared_nodes.issuperset(headings) and net_shared_size > 0


def _find_densest_region(page: Tree, text_nodes: Collection[int]) -> int:
    """Find the container with the most weighted text from `text_nodes`, expanded to its article."""
    children = page.children()

    def is_container(node: int) -> bool:
        has_block_children = any(page.labels[child] != TEXT for child in children[node])
        tag = page.tag(node)
        return (
            tag in ("root", "article")
            or has_block_children
            and (tag == "td" or tag not in PARAGRAPH_TAGS)
        )

    weights: Counter[int] = Counter()
    headline_regions = set()
    for text_node in text_nodes:
        ancestors = page.ancestors(text_node)
        articles = [node for node in ancestors if page.tag(node) == "article"]
        in_article_or_main = articles or any(
            page.tag(node) == "main" for node in ancestors
        )
        region = articles[0] if articles else next(filter(is_container, ancestors))
        weights[region] += page.sizes[text_node] * (
            DECLARED_WEIGHT if in_article_or_main else 1
        )
        if page.tag(page.parents[text_node]) == "h1":
            headline_regions.add(region)
    for region in headline_regions:
        weights[region] *= HEADLINE_WEIGHT if len(children[region]) > 1 else 1
    region = max(weights, key=weights.get, default=0)
    label = page.labels[region]
    parent = page.parents[region]
    has_matching_sibling = (
        sum(page.labels[child] == label for child in children[parent]) > 1
    )
    return (
        parent
        if has_matching_sibling and label.startswith(("section", "div."))
        else region
    )


def _extract_content_runs(page: Tree, wrapper: dict | None) -> list[int]:
    """Apply `wrapper` to a page and return the text nodes of its headline and content slot."""
    text_nodes, constant_nodes, region = page.prose(), set(), None
    if wrapper and wrapper["witnesses"]:
        template = Tree(**wrapper["tree"])
        node_to_slot = align(page, template)
        constant_slots = set(wrapper["constant"])
        constant_nodes = {
            node
            for node in _find_matching_text_nodes(page, template, node_to_slot)
            if node_to_slot[node] in constant_slots
        }
        if wrapper["layout"] == _hash_layout(page):
            region = next(
                (
                    node
                    for node in node_to_slot
                    if node_to_slot[node] == wrapper["content"]
                ),
                None,
            )
        if wrapper["witnesses"] >= MIN_SUPPORTING_PAGES:
            text_nodes = [node for node in text_nodes if node not in constant_nodes]
    variable_nodes = [node for node in text_nodes if node not in constant_nodes]
    if region is None:
        region = _find_densest_region(page, variable_nodes)
    region_nodes = [node for node in text_nodes if region in page.ancestors(node)]
    headlines = [
        node for node in variable_nodes if page.tag(page.parents[node]) == "h1"
    ]
    if set(headlines).isdisjoint(region_nodes):
        return [node for node in headlines if node < region][-1:] + region_nodes
    return region_nodes
