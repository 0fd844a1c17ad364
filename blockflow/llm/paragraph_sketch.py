"""Subtractable document fingerprints: invertible Bloom lookup table (IBLT) sketches of paragraphs.

Each paragraph's 64-bit digest is inserted into three cells of a small table. Subtracting two tables cancels any number
of shared paragraphs. A pure cell, which holds exactly one digest, reveals that digest; removing it from its other cells
exposes more pure cells (Goodrich and Mitzenmacher, 2011). If this peeling stalls, both versions are split into four
partitions and sketched again, quadrupling the table size. Only partitions that fail again are split further.

A paragraph is a non-blank line with surrounding whitespace trimmed. A text is treated as a set of paragraphs, ignoring
order and duplicates. Everything is a column expression, so there is no shuffle and all work stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockflow.functions.expressions import let
from blockflow.llm.corpus import text_or_empty

# The low bits of a digest select one cell in each row. The higher bits select its partition on each retry.
_ROWS, _BITS_PER_ROW, _BITS_PER_RETRY = 3, 4, 2
_CELL_BITS = _ROWS * _BITS_PER_ROW
N_CELLS = _ROWS << _BITS_PER_ROW


def paragraph_digests(text: Column) -> Column:
    """Return the distinct paragraph digests of a text, or an empty array for null, empty or blank text."""
    lines = F.transform(
        F.split(text_or_empty(text), "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda paragraph: F.xxhash64(paragraph))
    )


def build_sketch(text: Column) -> Column:
    """Build a text's sketch: its ``cells``, plus the ``digests`` that :func:`difference` needs for retries."""
    return let(paragraph_digests(text), _sketch_from_digests)


def fingerprint(sketch: Column) -> Column:
    """Serialize a :func:`build_sketch` result as comma-separated hex ``count:digests:checks``, blank if empty."""

    def format_cell(cell: Column) -> Column:
        fields = [F.hex(cell[name]) for name in ("count", "digests", "checks")]
        return F.when(cell["count"] > 0, F.concat_ws(":", *fields)).otherwise("")

    return F.lower(F.array_join(F.transform(sketch["cells"], format_cell), ","))


def difference(old: Column, new: Column) -> Column:
    """Compute the complete diff between two :func:`build_sketch` columns.

    Returns a struct with the sorted ``removed`` and ``added`` digests, the number of ``attempts``, and ``likeness``,
    the Jaccard similarity of the paragraph sets. Two texts without paragraphs, including nulls, have a similarity of 1.
    The cost is proportional to paragraphs times attempts, regardless of text length.
    """

    def attempt_decode(state: Column, shift: Column) -> Column:
        def peel_partition(partition: Column) -> Column:
            peeled = _peel(
                F.zip_with(
                    partition["old"]["cells"],
                    partition["new"]["cells"],
                    _subtract_cells,
                )
            )
            return _named_struct(part=partition, peeled=peeled)

        def merge_results(results: Column) -> Column:
            decoded = F.filter(results, lambda result: result["peeled"]["complete"])
            failed = F.filter(results, lambda result: ~result["peeled"]["complete"])
            return _named_struct(
                parts=F.flatten(
                    F.transform(
                        failed,
                        lambda result: _split_and_resketch(result["part"], shift),
                    )
                ),
                found=F.concat(state["found"], F.flatten(decoded["peeled"]["found"])),
                attempts=state["attempts"] + 1,
            )

        return F.when(F.size(state["parts"]) == 0, state).otherwise(
            let(F.transform(state["parts"], peel_partition), merge_results)
        )

    def compute_diff(pair: Column) -> Column:
        def build_result(state: Column) -> Column:
            removed = _digests_with_sign(state["found"], 1)
            added = _digests_with_sign(state["found"], -1)
            n_old = F.size(pair["old"]["digests"])
            similarity = F.coalesce(
                F.try_divide(n_old - F.size(removed), n_old + F.size(added)), F.lit(1.0)
            )
            return _named_struct(
                removed=removed,
                added=added,
                attempts=state["attempts"],
                likeness=similarity,
            )

        initial_state = _named_struct(
            parts=F.array(pair), found=_empty_cell_array(), attempts=F.lit(0)
        )
        return F.aggregate(
            F.sequence(F.lit(_CELL_BITS), F.lit(64), F.lit(_BITS_PER_RETRY)),
            initial_state,
            attempt_decode,
            build_result,
        )

    return let(_named_struct(old=old, new=new), compute_diff)


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Diff two stored :func:`fingerprint` strings without reading the documents.

    Returns a struct with ``removed``, ``added`` and ``complete``. Decoding usually completes for up to 20 changed
    paragraphs. If ``complete`` is false, the diff is partial and :func:`difference` must be run on the source texts.
    """

    def parse_cell(cell: Column) -> Column:
        count, digests, checksums = (
            F.coalesce(
                F.conv(F.split_part(cell, F.lit(":"), F.lit(field)), 16, -10).cast(
                    "long"
                ),
                F.lit(0),
            )
            for field in (1, 2, 3)
        )
        return _cell(count, digests, checksums)

    def build_result(peeled: Column) -> Column:
        return _named_struct(
            removed=_digests_with_sign(peeled["found"], 1),
            added=_digests_with_sign(peeled["found"], -1),
            complete=peeled["complete"],
        )

    old, new = (
        F.transform(
            F.split(F.coalesce(serialized, F.lit("," * (N_CELLS - 1))), ","), parse_cell
        )
        for serialized in (old, new)
    )
    return let(_peel(F.zip_with(old, new, _subtract_cells)), build_result)


def _sketch_from_digests(digests: Column) -> Column:
    def build_cell(selector: Column) -> Column:
        cell_digests = F.filter(digests, lambda digest: _maps_to_cell(digest, selector))
        return F.aggregate(cell_digests, _empty_cell(), _insert_digest)

    return _named_struct(
        digests=digests, cells=F.transform(_cell_selectors(), build_cell)
    )


def _split_and_resketch(partition: Column, shift: Column) -> Column:
    """Split a partition by the digest bits at ``shift`` and sketch both versions of each subpartition."""

    def in_bucket(bucket: Column) -> Callable[[Column], Column]:
        return (
            lambda digest: F.pmod(
                F.call_function("shiftright", digest, shift), 1 << _BITS_PER_RETRY
            )
            == bucket
        )

    def sketch_bucket(bucket: Column) -> Column:
        old, new = (
            let(
                F.filter(partition[side]["digests"], in_bucket(bucket)),
                _sketch_from_digests,
            )
            for side in ("old", "new")
        )
        return _named_struct(old=old, new=new)

    return F.transform(F.lit(list(range(1 << _BITS_PER_RETRY))), sketch_bucket)


def _peel(cells: Column) -> Column:
    """Peel a table, returning the pure cells ``found`` and a ``complete`` flag set if all cells end up empty."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["checks"] == _checksum(cell["digests"])
        )

    def peel_round(state: Column, _: Column) -> Column:
        def remove_pure_cells(pure: Column) -> Column:
            def update_cell(cell: Column, selector: Column) -> Column:
                return F.aggregate(
                    F.filter(
                        pure,
                        lambda pure_cell: _maps_to_cell(pure_cell["digests"], selector),
                    ),
                    cell,
                    _subtract_cells,
                )

            remaining = F.zip_with(state["cells"], _cell_selectors(), update_cell)
            next_state = _named_struct(
                cells=remaining,
                found=F.concat(state["found"], pure),
                ended=F.lit(False),
            )
            return F.when(F.size(pure) > 0, next_state).otherwise(
                state.withField("ended", F.lit(True))
            )

        pure_cells = F.array_distinct(F.filter(state["cells"], is_pure))
        return F.when(state["ended"], state).otherwise(
            let(pure_cells, remove_pure_cells)
        )

    def build_result(state: Column) -> Column:
        complete = F.forall(
            state["cells"], lambda cell: (cell["count"] == 0) & (cell["digests"] == 0)
        )
        return _named_struct(found=state["found"], complete=complete)

    # Every round except the last permanently empties a cell, so the cell count bounds the number of rounds.
    initial_state = _named_struct(
        cells=cells, found=_empty_cell_array(), ended=F.lit(False)
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), N_CELLS), initial_state, peel_round, build_result
    )


def _digests_with_sign(pure_cells: Column, sign: int) -> Column:
    return F.sort_array(
        F.filter(pure_cells, lambda cell: cell["count"] == sign)["digests"]
    )


def _cell_selectors() -> Column:
    """Return one selector per cell: its row's digest ``mask`` and the ``bits`` a masked digest must match."""
    width = 1 << _BITS_PER_ROW
    selectors = [
        f"named_struct('mask', {width - 1 << shift}L, 'bits', {slot << shift}L)"
        for shift in range(0, _CELL_BITS, _BITS_PER_ROW)
        for slot in range(width)
    ]
    return F.expr(f"array({', '.join(selectors)})")


def _maps_to_cell(digest: Column, selector: Column) -> Column:
    return digest.bitwiseAND(selector["mask"]) == selector["bits"]


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 16)


def _insert_digest(cell: Column, digest: Column) -> Column:
    return _cell(
        cell["count"] + 1,
        cell["digests"].bitwiseXOR(digest),
        cell["checks"].bitwiseXOR(_checksum(digest)),
    )


def _subtract_cells(a: Column, b: Column) -> Column:
    return _cell(
        a["count"] - b["count"],
        a["digests"].bitwiseXOR(b["digests"]),
        a["checks"].bitwiseXOR(b["checks"]),
    )


def _cell(count: Column, digests: Column, checksums: Column) -> Column:
    return _named_struct(count=count, digests=digests, checks=checksums)


def _empty_cell() -> Column:
    return _cell(*[F.lit(0).cast("long")] * 3)


def _empty_cell_array() -> Column:
    return F.array_repeat(_empty_cell(), 0)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
