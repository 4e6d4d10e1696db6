"""Remove boilerplate lines using a fixed-depth template tree, as in log parsing.

Value-like tokens are masked, and each line is assigned to a leaf by its token count and leading
tokens. The remaining tokens are its fields. Constant fields are identified by comparing lines
within a leaf in two ways, so a variable value may repeat any number of times:

- Lines with the same highest-support fields share a template, regardless of their other fields.
- Each frequent field selects one of its lines as a cluster centre. Lines that contain the field and
  match the centre in enough fields share a template. This finds rare templates that share a leaf
  with a common one.

The tree is represented only by grouping keys, so no task has to hold an entire leaf, however large,
and the result is independent of line order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    first,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from latecast.llm.arrays import let
from latecast.llm.rows import (
    join_on_document_key,
    document_key,
    checkpoint_and_release,
    with_group_totals,
)
from latecast.operators.frames import with_column_once

_WILDCARD = "<*>"

# Matches tokens containing a digit, an at sign or a URL scheme: counts, dates, addresses and links.
_VALUE_TOKEN = r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S++"


def drop_recurring_lines(
    documents: DataFrame,
    min_documents: int = 5,
    keep_first: bool = True,
    leading_tokens: int = 2,
    min_constant_share: float = 0.6,
    min_characters: int = 8,
    short_line_factor: int = 4,
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_documents`` documents.

    ``dropped_lines`` lists the zero-based numbers of the removed lines. With ``keep_first``, the
    document with the lowest id keeps its lines, so heavily duplicated text is not lost entirely.

    A line matches a template if they share at least ``min_constant_share`` of the line's fields. A
    line matching several recurring templates is kept only if its document is first for all of them.

    Lines with fewer than ``min_characters`` non-whitespace characters match only lines with the
    same unmasked tokens. Short lines such as "Yes." also repeat by chance, so their document
    threshold is multiplied by ``short_line_factor``. Blank lines are always kept.

    Every input row is returned. Null text stays null, and text that loses all its lines becomes
    empty. Rows with the same id and text count as one document and get identical results. A null id
    counts as first only if none of the template's documents has a non-null id.
    """
    has_min_support = col("support") >= min_documents
    frequent_leaf_lines = with_group_totals(
        checkpoint_and_release(_parse_lines(documents, leading_tokens, min_characters)),
        ["leaf"],
        "key",
        having=has_min_support,
        support=count("*"),
        varied=F.min("shape") != F.max("shape"),
    )
    lines = checkpoint_and_release(frequent_leaf_lines.drop("support"))
    shapes = _aggregate_shapes(
        documents, lines.filter("varied"), leading_tokens, min_characters
    )
    templates = _mine_templates(
        checkpoint_and_release(shapes), has_min_support, min_constant_share
    )
    template = explode(coalesce("templates", array("shape"))).alias("template")
    line_templates = lines.join(templates, "shape", "left").select(
        "key", "line_no", "short", template
    )
    support_factor = when(col("short"), short_line_factor).otherwise(1)
    recurring = with_group_totals(
        checkpoint_and_release(line_templates),
        ["template", "short"],
        "key",
        having=col("support") >= min_documents * support_factor,
        support=count_distinct("key"),
        first_id=F.min("key.doc_id"),
    )
    if keep_first:
        recurring = recurring.filter("NOT key.doc_id <=> first_id")
    line_numbers = sort_array(collect_set("line_no")).alias("dropped_lines")
    annotated = join_on_document_key(
        documents, checkpoint_and_release(recurring.groupBy("key").agg(line_numbers))
    )
    dropped = col("dropped_lines")
    return annotated.withColumns(
        {
            "text": when(dropped.isNull(), col("text")).otherwise(
                _remove_lines(dropped)
            ),
            "dropped_lines": coalesce(dropped, array().cast("array<int>")),
        }
    )


def _has_enough_constant_text(tokens: Column, min_characters: int) -> Column:
    return length(array_join(array_remove(tokens, _WILDCARD), "")) >= min_characters


def _tokenize_and_mask(line: Column, min_characters: int) -> Column:
    def tokenize(text: Column) -> Column:
        return array_remove(split(text, r"\s+"), "")

    # Leave lines with too little constant text unmasked, or unrelated lines of values would match.
    masked = let(
        tokenize(regexp_replace(line, _VALUE_TOKEN, _WILDCARD)),
        lambda tokens: when(_has_enough_constant_text(tokens, min_characters), tokens),
    )
    return coalesce(when(line.rlike("[0-9@/]"), masked), tokenize(line))


def _parse_lines(
    documents: DataFrame, leading_tokens: int, min_characters: int
) -> DataFrame:
    """Return each non-blank line's key, line_no, short flag, leaf and shape (masked token hash)."""
    tokens, is_short = col("tokens"), col("short")
    lines = documents.select(document_key(), split("text", "\n").alias("lines")).select(
        "key", posexplode_outer("lines").alias("line_no", "line")
    )
    prefix = when(is_short, tokens).otherwise(F.slice(tokens, 1, leading_tokens))
    leaf = xxhash64(size(tokens), prefix)
    return (
        with_column_once(
            lines, "tokens", _tokenize_and_mask(col("line"), min_characters)
        )
        .filter(size(tokens) > 0)
        .withColumn("short", ~_has_enough_constant_text(tokens, min_characters))
        .select(
            "key",
            "line_no",
            "short",
            leaf.alias("leaf"),
            xxhash64(tokens).alias("shape"),
        )
    )


def _aggregate_shapes(
    documents: DataFrame, lines: DataFrame, leading_tokens: int, min_characters: int
) -> DataFrame:
    """Return the leaf, document count and field hashes for each shape in ``lines``.

    Fields are as large as the text, so they are extracted only here, from one line per shape.
    """
    shapes = lines.groupBy("shape", "leaf").agg(
        count_distinct("key").alias("documents"),
        F.min(struct("key", "line_no")).alias("at"),
    )
    samples = shapes.groupBy(col("at.key").alias("key")).agg(
        collect_list(struct("shape", "leaf", "documents", "at.line_no")).alias(
            "samples"
        )
    )

    def attach_line_text(texts: Column) -> Column:
        return transform(
            "samples", lambda sample: sample.withField("line", texts[sample["line_no"]])
        )

    sample_documents = join_on_document_key(
        documents.select("doc_id", "text"), samples, "inner"
    )
    sample_lines = sample_documents.select(
        inline(let(split("text", "\n"), attach_line_text))
    )
    tokenized = with_column_once(
        sample_lines, "tokens", _tokenize_and_mask(col("line"), min_characters)
    )
    field_tokens = F.slice("tokens", leading_tokens + 1, size("tokens"))
    fields = transform(field_tokens, lambda token: F.hash(token)).alias("fields")
    return tokenized.select("shape", "leaf", "documents", fields).distinct()


def _mine_templates(
    shapes: DataFrame, has_min_support: Column, min_constant_share: float
) -> DataFrame:
    """Return the ``templates`` of each distinct masked line (shape) with enough frequent fields."""
    n_fields = size("fields")
    # Round before ceil: floating-point error puts products such as 0.56 * 25 just above an integer.
    min_fields = (
        ceil(F.round(n_fields * min_constant_share, 9)).cast("int").alias("needed")
    )
    cells = shapes.select("*", min_fields).select(
        "*", posexplode("fields").alias("place", "content")
    )
    cells = cells.select(
        "shape",
        "documents",
        "needed",
        xxhash64("leaf", "place", "content").alias("cell"),
    )
    support = F.sum("documents")
    frequent_cells = with_group_totals(
        cells,
        ["cell"],
        "shape",
        having=has_min_support,
        support=support,
        centre=F.min("shape"),
    )
    ranked = frequent_cells.groupBy("shape", "needed").agg(
        sort_array(collect_list(struct("support", "cell", "centre")), False).alias(
            "cells"
        )
    )
    candidates = ranked.filter(size("cells") >= col("needed")).select(
        "shape",
        "needed",
        xxhash64(F.slice("cells.cell", 1, greatest("needed", lit(1)))).alias(
            "template"
        ),
        array_distinct("cells.centre").alias("centres"),
    )
    candidates = checkpoint_and_release(candidates.join(shapes, "shape"))
    centre_pairs = with_group_totals(
        candidates.withColumn("centre", explode("centres")),
        ["centre"],
        "shape",
        having=has_min_support & col("pattern").isNotNull(),
        support=support,
        pattern=first(when(col("shape") == col("centre"), col("fields")), True),
    )
    n_matching = size(
        array_remove(zip_with("fields", "pattern", lambda a, b: a == b), False)
    )
    centre_matches = centre_pairs.filter(n_matching >= col("needed")).select(
        "shape", col("centre").alias("template")
    )
    assignments = candidates.select("shape", "template").unionByName(centre_matches)
    return checkpoint_and_release(
        assignments.groupBy("shape").agg(collect_set("template").alias("templates"))
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(split("text", "\n"), join_remaining)
