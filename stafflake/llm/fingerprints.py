"""Document fingerprints from closed syncmers (Edgar, 2021), in built-in expressions only.

A k-mer is a run of k words or characters. It is a closed syncmer if the least of its s-mers, by
hash, is its first or its last. That depends on the k-mer alone, so a passage yields the same
anchors in every document that holds it, and any shared passage of ``2k - s - 1`` units has one.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stafflake.llm.corpus import bind_once, select_texts, split_words

# A text has few word k-mers if it has fewer words than this, or lies mostly in runs this long.
_SHORT_TEXT_WORDS = 40
_UNSPACED_CHARS = 40


@dataclass(frozen=True)
class Syncmers:
    """Which k-mers become anchors: about ``2 / (k - s + 1)`` of them.

    Use characters for scripts that put no spaces between words.
    """

    k: int = 8
    s: int = 2
    unit: Literal["word", "character"] = "word"

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k or self.unit not in ("word", "character"):
            raise ValueError(
                "syncmers need 0 < s < k, and words or characters as their unit"
            )

    def anchors(self, text: Column) -> Column:
        """List a text's anchors in order, each with its ``position`` in units and its ``hash``.

        A text without a syncmer, such as a short, empty or null one, is one anchor as a whole.
        """
        text = F.coalesce(text, F.lit(""))
        units = split_words(text) if self.unit == "word" else F.split(text, "")
        return bind_once(
            F.transform(units, lambda unit: F.xxhash64(unit)), self._anchors_of_units
        )

    def _anchors_of_units(self, units: Column) -> Column:
        def anchor(position: Column, run: Column) -> Column:
            return F.struct(position.alias("position"), F.hash(run).alias("hash"))

        def syncmer_at(position: Column) -> Column:
            return anchor(position, F.slice(units, position + 1, self.k))

        def closed_starts(inner: Column) -> Column:
            last = self.k - self.s

            def is_closed(start: Column) -> Column:
                least = F.array_min(F.slice(inner, start + 1, last + 1))
                return F.least(F.get(inner, start), F.get(inner, start + last)) == least

            return F.filter(F.sequence(F.lit(0), F.size(units) - self.k), is_closed)

        def s_mer(first: Column, start: Column) -> Column:
            return F.xxhash64(
                first, *(F.get(units, start + step) for step in range(1, self.s))
            )

        s_mers = F.transform(units, s_mer)
        return bind_once(
            F.when(F.size(units) >= self.k, bind_once(s_mers, closed_starts)),
            lambda starts: F.when(
                F.size(starts) > 0, F.transform(starts, syncmer_at)
            ).otherwise(F.array(anchor(F.lit(0), units))),
        )


def anchor_set(anchors: Column) -> Column:
    """List the distinct hashes of anchors, in the order of their first appearance."""
    return F.array_distinct(anchors["hash"])


def format_fingerprint(hashes: Column) -> Column:
    """Write an ``anchor_set`` as text, eight hex digits per anchor."""
    as_bytes = F.transform(
        hashes, lambda value: F.right(F.hex(value + F.lit(3 << 32)), F.lit(8))
    )
    return F.lower(F.array_join(as_bytes, ""))


def jaccard_similarity(hashes: Column, other: Column) -> Column:
    """The Jaccard similarity of two ``anchor_set``: 1 for equal texts, 0 for unrelated ones."""
    return bind_once(
        F.size(F.array_intersect(hashes, other)),
        lambda shared: shared / (F.size(hashes) + F.size(other) - shared),
    )


def anchor_sets(text: Column) -> Column:
    """Give a text an ``anchor_set`` of ``words``, and one of ``characters`` if it has few k-mers.

    The second serves short texts and scripts without spaces; for all other texts it is empty.
    """

    def of_characters(words: Column) -> Column:
        joined = F.array_join(words, " ")
        unspaced = F.array_join(
            F.filter(words, lambda word: F.length(word) >= _UNSPACED_CHARS), ""
        )
        has_few = (F.size(words) < _SHORT_TEXT_WORDS) | (
            F.length(unspaced) > F.length(joined) / 2
        )
        hashes = anchor_set(Syncmers(5, 3, "character").anchors(joined))
        return F.when(has_few, hashes).otherwise(F.array())

    return F.struct(
        anchor_set(Syncmers().anchors(text)).alias("words"),
        bind_once(split_words(F.coalesce(text, F.lit(""))), of_characters).alias(
            "characters"
        ),
    )


def union_anchor_sets(sets: Column) -> Column:
    """Unite a text's ``anchor_sets`` into one ``anchor_set``."""
    return F.array_union(sets["words"], sets["characters"])


def anchor_sets_similarity(sets: Column, other: Column) -> Column:
    """The ``likeness`` of two ``anchor_sets``, over the kinds of anchor that both have."""
    both_have = F.least(F.size(sets["characters"]), F.size(other["characters"])) > 0
    by_words = jaccard_similarity(sets["words"], other["words"])
    return F.when(
        both_have, jaccard_similarity(union_anchor_sets(sets), union_anchor_sets(other))
    ).otherwise(by_words)


def find_best_shift(anchors: Column, other: Column) -> Column:
    """Match two texts by position: the ``shift`` on which most shared anchors agree.

    The shift is how many units later the other text has them, and ``anchors`` how many agree. An
    anchor counts where it first occurs, a tie goes to the greater shift, and texts that share no
    anchor give null.
    """

    def tagged(items: Column, side: int) -> Column:
        # Negated positions on one side make the two first occurrences of a hash neighbours.
        return F.transform(
            items,
            lambda item: F.struct(
                item["hash"].alias("hash"),
                F.lit(side).alias("side"),
                (item["position"] * side).alias("signed"),
            ),
        )

    def shifts(both: Column) -> Column:
        def shift_after(item: Column, i: Column) -> Column:
            after = F.get(both, i + 1)
            is_match = (item["hash"] == after["hash"]) & (item["side"] < after["side"])
            return F.when(is_match, after["signed"] + item["signed"])

        return F.sort_array(F.array_compact(F.transform(both, shift_after)))

    def commonest(ordered: Column) -> Column:
        firsts = F.transform(
            ordered,
            lambda shift, i: F.when(~shift.eqNullSafe(F.get(ordered, i - 1)), i),
        )

        def longest_run(starts: Column) -> Column:
            def run(start: Column, i: Column) -> Column:
                end = F.coalesce(F.get(starts, i + 1), F.size(ordered))
                shift = F.get(ordered, start)
                return F.struct((end - start).alias("anchors"), shift.alias("shift"))

            return F.array_max(F.transform(starts, run))

        return bind_once(F.array_compact(firsts), longest_run)

    both = F.sort_array(F.concat(tagged(anchors, -1), tagged(other, 1)))
    return bind_once(bind_once(both, shifts), commonest)


def fingerprint_documents(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Give every row its ``doc_id``, ``anchors`` and ``fingerprint``, without a shuffle.

    Rows are independent, so repeated rows and null ids pass through. Equal texts get equal
    fingerprints, and so do null, empty and, by words, blank ones. Work is linear in the text.
    Other columns are ignored, and no rows give no rows.
    """
    anchored = select_texts(docs).select(
        "doc_id", scheme.anchors(F.col("text")).alias("anchors")
    )
    return anchored.withColumn(
        "fingerprint", format_fingerprint(anchor_set(F.col("anchors")))
    )
