"""Fingerprint texts with Merkle trees over their paragraphs and sections.

The leaves are newline-delimited paragraphs. Consecutive paragraphs form a section, and the root
hashes the sections. Roots match if and only if the texts do; otherwise, the differing branches
locate the edits. Everything here is a column expression that runs in the JVM.

Sections use content-defined chunking: a section ends after a blank paragraph, or after one whose
hash ends in certain digits. Boundaries do not depend on earlier content, so inserting a paragraph
leaves the other sections unchanged.

Each leaf also stores short hashes of its phrases. These do not affect the root hash, but locate
edits within a paragraph, which matters for texts with few line breaks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.binding import let
from tailback.llm.expressions import prefix_sums, sorted_contains, total
from tailback.llm.frames import with_struct_fields

# Four of the sixteen hex digits end a section, so a section has four paragraphs on average.
SECTION_BOUNDARY_THRESHOLD = "4"
# A phrase ends with the first word that contains punctuation or crosses this character limit.
PHRASE_CHARS = 48
_PHRASE = (
    rf"(?!\z)[^.,;:!?、-。]{{0,{PHRASE_CHARS}}}+(?:[、。]|\S{{0,{PHRASE_CHARS}}}+\s*+)"
)


def _node_hash(level: str, content: Column) -> Column:
    """Hash with SHA-256, prefixing the level so a leaf cannot collide with an internal node."""
    return F.sha2(F.concat(F.lit(level), content), 256)


def _phrase_nodes(line: Column) -> Column:
    def build_node(phrase: Column) -> Column:
        return F.struct(
            F.xxhash64(F.rtrim(phrase)).alias("hash"), F.length(phrase).alias("length")
        )

    return F.transform(F.regexp_extract_all(line, F.lit(_PHRASE), 0), build_node)


def _paragraph_nodes(lines: Column) -> Column:
    def build_leaves(ends: Column) -> Column:
        def build_leaf(line: Column, i: Column) -> Column:
            return F.struct(
                _node_hash("p", line).alias("hash"),
                F.coalesce(F.get(ends, i - 1), F.lit(0)).alias("start"),
                (F.get(ends, i) - 1).alias("end"),
                _phrase_nodes(line).alias("phrases"),
            )

        return F.transform(lines, build_leaf)

    return let(
        prefix_sums(F.transform(lines, lambda line: F.length(line) + 1)), build_leaves
    )


def _section_nodes(paragraphs: Column) -> Column:
    def mark_boundary(paragraph: Column, i: Column) -> Column:
        is_hash_boundary = (
            F.substring(paragraph["hash"], -1, 1) < SECTION_BOUNDARY_THRESHOLD
        )
        is_blank = paragraph["start"] == paragraph["end"]
        return F.when(
            is_hash_boundary | is_blank | (i + 1 == F.size(paragraphs)), i + 1
        )

    def build_node(children: Column) -> Column:
        digest = _node_hash("s", F.array_join(children["hash"], ""))
        return F.struct(digest.alias("hash"), children.alias("paragraphs"))

    def build_sections(boundaries: Column) -> Column:
        def build_section(end: Column, i: Column) -> Column:
            # Look up by index, since slicing would copy all paragraphs for every section.
            indices = F.sequence(
                F.coalesce(F.get(boundaries, i - 1), F.lit(0)), end - 1
            )
            return let(
                F.transform(indices, lambda index: F.get(paragraphs, index)), build_node
            )

        return F.transform(boundaries, build_section)

    return let(F.array_compact(F.transform(paragraphs, mark_boundary)), build_sections)


def merkle_tree(text: Column) -> Column:
    """Build a struct with the ``root`` hash and the ``sections``, each with its ``paragraphs``.

    A paragraph has a ``hash``, ``start`` and exclusive ``end`` offsets in code points, and the
    ``phrases`` that cover it. Null or empty text is treated as one empty paragraph.
    """

    def build_tree(sections: Column) -> Column:
        root = _node_hash("r", F.array_join(sections["hash"], ""))
        return F.struct(root.alias("root"), sections.alias("sections"))

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return let(let(let(lines, _paragraph_nodes), _section_nodes), build_tree)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` and its root hash, ``fingerprint``, for each row independently."""

    def build_fields(tree: Column) -> Column:
        return F.struct(tree["root"].alias("fingerprint"), tree.alias("tree"))

    return with_struct_fields(docs, let(merkle_tree(F.col("text")), build_fields))


def _unmatched_nodes(nodes: Column, others: Column) -> Column:
    """Return the nodes whose hash does not appear in ``others``, preserving order."""

    def find_unmatched(candidates: Column) -> Column:
        def exclude(shared_hashes: Column) -> Column:
            unmatched = F.filter(
                candidates, lambda n: ~sorted_contains(shared_hashes, n["hash"])
            )
            return F.when(F.size(shared_hashes) > 0, unmatched).otherwise(candidates)

        return let(
            F.sort_array(F.array_intersect(candidates["hash"], others["hash"])), exclude
        )

    return let(nodes, find_unmatched)


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """Return the paragraphs in ``tree`` but not in ``other``; swap them for the reverse diff.

    Equal roots short-circuit the comparison, and only sections missing from ``other`` are searched.
    Paragraphs that were only moved or duplicated do not count as changed.
    """
    candidates = F.flatten(
        _unmatched_nodes(tree["sections"], other["sections"])["paragraphs"]
    )
    changed = _unmatched_nodes(candidates, F.flatten(other["sections"]["paragraphs"]))
    return F.when(tree["root"] != other["root"], changed).otherwise(F.array())


def _with_paragraph_diffs(
    tree: Column, other: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Compute the changed paragraphs of each tree once and pass both arrays to ``func``."""
    diffs = F.array(changed_paragraphs(tree, other), changed_paragraphs(other, tree))
    return let(diffs, lambda changed: func(changed[0], changed[1]))


def _phrases_with_offsets(paragraph: Column) -> Column:
    def to_span(phrase: Column, relative_end: Column) -> Column:
        end = paragraph["start"] + relative_end
        start = end - phrase["length"]
        return F.struct(
            phrase["hash"].alias("hash"), start.alias("start"), end.alias("end")
        )

    return F.zip_with(
        paragraph["phrases"], prefix_sums(paragraph["phrases"]["length"]), to_span
    )


def changed_phrases(tree: Column, other: Column) -> Column:
    """Return the edited phrases in ``changed_paragraphs``, with ``start`` and ``end`` offsets.

    A phrase counts as edited if it appears in none of the other tree's changed paragraphs.
    """

    def locate_edits(left: Column, right: Column) -> Column:
        spans = F.flatten(F.transform(left, _phrases_with_offsets))
        return _unmatched_nodes(spans, F.flatten(right["phrases"]))

    return _with_paragraph_diffs(tree, other, locate_edits)


def likeness(tree: Column, other: Column) -> Column:
    """Return a similarity from 0 to 1: the fraction of unchanged characters across both texts.

    Within a changed paragraph, only the changed phrases and the newline count as changed.
    """

    def diff_size(left: Column, right: Column) -> Column:
        phrases = _unmatched_nodes(
            F.flatten(left["phrases"]), F.flatten(right["phrases"])
        )
        return total(phrases["length"]) + F.size(left)

    def count_chars(root: Column) -> Column:
        return (
            F.element_at(F.element_at(root["sections"], -1)["paragraphs"], -1)["end"]
            + 1
        )

    n_changed = _with_paragraph_diffs(
        tree, other, lambda a, b: diff_size(a, b) + diff_size(b, a)
    )
    return 1 - n_changed / (count_chars(tree) + count_chars(other))
