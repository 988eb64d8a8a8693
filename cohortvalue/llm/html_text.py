"""Extract main text using a decision tree over shallow text block features (Kohlschuetter et al., 2010).

Each page is flattened into blocks. Features include the word count and link density of each block and its two
neighbours, plus the block's markup context (``BlockContext``), which distinguishes short paragraphs from short adverts.
Training pages have informative, missing or misleading markup so that the tree learns how much to rely on it.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from cohortvalue.errors import InputError
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.llm.frames import nest_rows, unnest_rows, utf8_bytes
from cohortvalue.llm.kernels.html_blocks import split_blocks
from cohortvalue.llm.kernels.page_outline import BlockContext, compute_block_contexts
from cohortvalue.llm.labelled_pages import generate_labelled_pages
from cohortvalue.llm.tasks import make_row_udf
from cohortvalue.runtime import checkpoint

NEIGHBOUR_FEATURES = ("words", "link_density")
OWN_FEATURES = (*NEIGHBOUR_FEATURES, *BlockContext._fields)
BLOCK_FIELDS = ", ".join(f"{name}: double" for name in OWN_FEATURES)
TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")

# Dropping content costs more than retaining boilerplate. The minimum leaf share prevents overfitting to outliers.
CONTENT_WEIGHT = 3.0
MIN_LEAF_SHARE = 0.002


@dataclass(frozen=True)
class BlockTree:
    """A fitted decision tree, evaluated as a SQL expression to avoid exploding pages into one row per block."""

    model: DecisionTreeClassificationModel

    def is_content(self, features: Sequence[Column]) -> Column:
        """Predict from a block's features whether it is main content."""

        def parse_subtree(lines: Iterator[str]) -> Column:
            line = next(lines)
            if not (split := TREE_SPLIT_PATTERN.search(line)):
                return lit(line.endswith("Predict: 1.0"))
            left_branch = parse_subtree(lines)
            next(lines)
            return when(
                features[int(split[1])] <= float(split[2]), left_branch
            ).otherwise(parse_subtree(lines))

        return parse_subtree(iter(self.model.toDebugString.splitlines()[1:]))


def extract_text_blocks(html: Column | str) -> Column:
    """Return a page's blocks in document order, each with its ``text`` and ``OWN_FEATURES``."""
    return make_row_udf(_blocks, f"array<struct<text: string, {BLOCK_FIELDS}>>")(
        utf8_bytes(html)
    )


def builtin_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Return ``blocks`` labelled with ``is_content`` for each synthetic page from ``generate_labelled_pages``."""
    return label_blocks(
        create_literal_table(
            spark, generate_labelled_pages(), "html string, main_text string"
        )
    )


def label_blocks(
    pages: DataFrame, html: str = "html", main_text: str = "main_text"
) -> DataFrame:
    """Label each block as content if it matches a line of the page's ground-truth main text."""
    lines = F.split(coalesce(main_text, lit("")), "\n")
    blocks_df = pages.select(
        extract_text_blocks(html).alias("blocks"), lines.alias("lines")
    )

    def add_label(block: Column) -> Column:
        return block.withField(
            "is_content", array_contains("lines", block["text"])
        ).dropFields("text")

    return blocks_df.select(transform("blocks", add_label).alias("blocks"))


def build_block_examples(labelled_df: DataFrame) -> DataFrame:
    """Return one training example per block, with a ``values`` array, its ``features`` vector and a ``label``."""

    def build_example(block: Column, idx: Column) -> Column:
        return struct(
            array(*_block_features(idx)).alias("values"),
            block["is_content"].cast("double").alias("label"),
        )

    return labelled_df.select(inline(transform("blocks", build_example))).withColumn(
        "features", array_to_vector("values")
    )


def fit_block_tree(labelled_df: DataFrame, max_depth: int = 10) -> BlockTree:
    """Train the block classifier on a DataFrame with the same schema as ``builtin_labelled_blocks``."""
    examples_df = checkpoint(build_block_examples(labelled_df))
    if examples_df.isEmpty():
        raise InputError("The block classifier needs at least one labelled block.")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=256, impurity="entropy", seed=0
    )
    classifier.setParams(weightCol="weight", minWeightFractionPerNode=MIN_LEAF_SHARE)
    return BlockTree(
        classifier.fit(examples_df.withColumn("weight", F.pow(CONTENT_WEIGHT, "label")))
    )


def extract_main_text(
    pages: DataFrame, tree: BlockTree | None = None, html: str = "html"
) -> DataFrame:
    """Add each page's main ``text``, total block count (``n_blocks``) and content block count (``n_kept_blocks``).

    Blocks that ``tree`` classifies as content are joined with newlines in document order. By default, the tree is
    trained on the built-in dataset. Character references are decoded, and whitespace within a block, including line
    breaks, is collapsed to a single space. Scripts, styles, comments, controls and hidden elements are skipped.

    Null pages, empty pages and pages without content produce an empty string. Unclosed and unmatched tags are
    tolerated, and there is no size or depth limit. Pages are processed independently without a shuffle, so duplicate
    rows get the same result and empty input produces empty output.
    """
    tree = tree or fit_block_tree(builtin_labelled_blocks(pages.sparkSession))
    df = nest_rows(pages, blocks=extract_text_blocks(html))
    df = df.withColumn(
        "kept", F.filter("blocks", lambda _, idx: tree.is_content(_block_features(idx)))
    )
    result_cols = {
        "text": array_join("kept.text", "\n"),
        "n_blocks": size("blocks"),
        "n_kept_blocks": size("kept"),
    }
    return unnest_rows(df.withColumns(result_cols), *result_cols)


def _block_features(idx: Column) -> list[Column]:
    """Return the features of ``blocks[idx]`` and its neighbours, zero-padded at page boundaries."""
    neighbour_features = (
        get("blocks", idx + offset)[name]
        for offset in (-1, 1)
        for name in NEIGHBOUR_FEATURES
    )
    block_features = (get("blocks", idx)[name] for name in OWN_FEATURES)
    return [
        *block_features,
        *(coalesce(value, lit(0.0)) for value in neighbour_features),
    ]


def _blocks(content: bytes) -> list[tuple]:
    page = split_blocks(content.decode("utf-8-sig", "replace"))
    return [
        (*block[:3], *context)
        for block, context in zip(page.blocks, compute_block_contexts(page))
    ]
