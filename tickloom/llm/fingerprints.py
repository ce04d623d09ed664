"""Document fingerprints for set reconciliation: invertible Bloom lookup tables of paragraphs.

Each distinct paragraph digest is inserted into three cells, one per subtable (Goodrich and
Mitzenmacher, 2011). A cell holds a count, the XOR of its digests and the XOR of their checksums.
Subtracting two tables cancels all shared paragraphs, regardless of their number. The difference is
decoded by peeling: read the digest from a pure cell (one with a single digest), remove it from all
of its cells, and repeat until the table is empty. If peeling stalls, the table was too small.

Tables are stored as sparse arrays of non-empty cells, so cost scales with the paragraph count
rather than the table size. The module uses only built-in Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import null_to_empty
from tickloom.llm.expressions import empty_array, let, make_struct

DEFAULT_CELLS = 48
NUM_HASHES = 3
GROWTH_FACTOR = 16

# The final attempt uses thousands of times more cells than any text has lines.
_MAX_ATTEMPTS = 11
# Peeling n differences takes O(log log n) passes. A nearly full table that needs more is treated as stalled.
_MAX_PEEL_PASSES = 12


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct 64-bit digests of a text's non-blank lines, treating null as empty."""
    lines = F.filter(F.split(null_to_empty(text), "\n"), lambda line: line.rlike(r"\S"))
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def fingerprint(text: Column | str, cells: int = DEFAULT_CELLS) -> Column:
    """Return a text's paragraph sketch as a string whose length is bounded by ``cells``."""
    return _serialise_sketch(
        _build_sketch(paragraph_digests(text), _subtable_width(cells)), cells
    )


def fingerprint_difference(left: Column, right: Column) -> Column:
    """Diff two stored fingerprints into ``only_left``, ``only_right`` and ``complete``.

    If ``complete`` is false, the decoded digests are correct but partial, and the texts need larger
    fingerprints. The result is null if either fingerprint is null or their sizes differ.
    """
    left_cells, right_cells = (
        F.substring_index(side, "|", 1).cast("long") for side in (left, right)
    )
    decoded = _peel_sketch(
        _subtract_sketches(_parse_sketch(left), _parse_sketch(right)),
        _subtable_width(left_cells),
    )
    return F.when(left_cells == right_cells, decoded)


def compare_versions(
    df: DataFrame, text_col: str, *other_cols: str, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Compare ``text_col`` with each of ``other_cols`` in the same row, without a shuffle.

    Adds ``fingerprint`` and, for each other column, ``<name>_fingerprint`` and the struct
    ``<name>_difference``:

    - ``only_left`` and ``only_right``: the digests of the paragraphs unique to each side.
    - ``likeness``: the Jaccard similarity of the paragraph sets; 1 if both are empty.
    - ``cells``: the table size at which decoding succeeded. The fingerprints are tried first, and
      each retry uses tables 16 times larger, so the difference is always complete.

    Null text is treated as empty, and paragraph order and repetition are ignored.
    Each input row, including duplicates, produces one output row. Existing columns with the output
    names are replaced, and empty input produces empty output.
    """
    if cells < NUM_HASHES:
        raise ValueError(f"a table needs at least {NUM_HASHES} cells")

    def sketch_column(name: str) -> Column:
        digests_expr = paragraph_digests(name)
        return let(
            digests_expr,
            lambda digests: make_struct(
                digests=digests, table=_build_sketch(digests, _subtable_width(cells))
            ),
        )

    def build_results(sketches: Column) -> Column:
        fields = {"fingerprint": _serialise_sketch(sketches[0].table, cells)}
        for i, name in enumerate(other_cols, start=1):
            fields[f"{name}_fingerprint"] = _serialise_sketch(sketches[i].table, cells)
            fields[f"{name}_difference"] = _reconcile_sketches(
                sketches[0], sketches[i], cells
            )
        return F.array(make_struct(**fields))

    output_cols = [
        f"{name}_{suffix}"
        for name in other_cols
        for suffix in ("fingerprint", "difference")
    ]
    # A generator expression evaluates the results once, however they are referenced downstream.
    results = F.inline(
        let(F.array(*map(sketch_column, (text_col, *other_cols))), build_results)
    )
    return df.drop("fingerprint", *output_cols).select("*", results)


def _reconcile_sketches(left: Column, right: Column, cells: int) -> Column:
    """Decode the difference of two sketches, retrying with larger tables until peeling succeeds."""
    sizes = [cells * GROWTH_FACTOR**attempt for attempt in range(_MAX_ATTEMPTS)]

    def decode_at_width(width: Column) -> Column:
        left_table, right_table = (
            F.when(width == _subtable_width(cells), side.table).otherwise(
                _build_sketch(side.digests, width)
            )
            for side in (left, right)
        )
        return _peel_sketch(_subtract_sketches(left_table, right_table), width)

    def try_decode(state: Column, size: Column) -> Column:
        decoded = let(_subtable_width(size), decode_at_width).withField("cells", size)
        is_too_small = size < F.abs(F.size(left.digests) - F.size(right.digests))
        return F.when(state.complete | is_too_small, state).otherwise(decoded)

    def add_similarity(state: Column) -> Column:
        intersection_size = F.size(left.digests) - F.size(state.only_left)
        similarity = F.try_divide(
            intersection_size, F.size(left.digests) + F.size(state.only_right)
        )
        result = state.dropFields("complete").withField(
            "likeness", F.coalesce(similarity, F.lit(1.0))
        )
        return F.when(state.complete, result).otherwise(
            F.raise_error("no table could be peeled")
        )

    empty_digests = empty_array("long")
    initial_state = make_struct(
        only_left=empty_digests,
        only_right=empty_digests,
        complete=F.lit(False),
        cells=F.lit(0).cast("long"),
    )
    return F.aggregate(
        F.lit(sizes).cast("array<long>"), initial_state, try_decode, add_similarity
    )


def _subtable_width(cells: Column | int) -> Column:
    """Return the number of cells in each of the three subtables."""
    return F.floor(F.lit(cells) / NUM_HASHES)


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest)


def _build_cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Build entries that insert (``count`` 1) or remove (-1) each digest in subtables of ``width`` cells."""

    def build_digest_entries(digest: Column) -> Column:
        slots = (
            F.pmod(F.xxhash64(digest, width, F.lit(i)), width)
            for i in range(NUM_HASHES)
        )
        fields = {"count": F.lit(count), "digests": digest, "checks": _checksum(digest)}
        return F.array(
            *(
                make_struct(cell=slot * NUM_HASHES + i, **fields)
                for i, slot in enumerate(slots)
            )
        )

    return F.flatten(F.transform(digests, build_digest_entries))


def _build_sketch(digests: Column, width: Column) -> Column:
    return _sum_by_cell(_build_cell_entries(digests, 1, width))


def _subtract_sketches(left: Column, right: Column) -> Column:
    negated = F.transform(right, lambda cell: cell.withField("count", -cell["count"]))
    return _sum_by_cell(F.concat(left, negated))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell and return the non-empty cells in sorted order."""

    def merge_entries(a: Column, b: Column) -> Column:
        return make_struct(
            cell=a.cell,
            count=a["count"] + b["count"],
            digests=a.digests.bitwiseXOR(b.digests),
            checks=a.checks.bitwiseXOR(b.checks),
        )

    def sum_runs(sorted_entries: Column) -> Column:
        def mark_run_start(entry: Column, i: Column) -> Column:
            return F.when(~entry.cell.eqNullSafe(F.get(sorted_entries, i - 1).cell), i)

        def compute_run_totals(run_starts: Column) -> Column:
            def sum_run(start: Column, run_index: Column) -> Column:
                # Inside a lambda, ``slice`` would copy the whole array for every run.
                end = (
                    F.coalesce(F.get(run_starts, run_index + 1), F.size(sorted_entries))
                    - 1
                )
                tail_indices = F.sequence(start + 1, end)
                total = F.aggregate(
                    tail_indices,
                    sorted_entries[start],
                    lambda acc, i: merge_entries(acc, sorted_entries[i]),
                )
                return F.when(start == end, sorted_entries[start]).otherwise(total)

            return F.transform(run_starts, sum_run)

        return let(
            F.array_compact(F.transform(sorted_entries, mark_run_start)),
            compute_run_totals,
        )

    cells = let(F.sort_array(entries), sum_runs)
    return F.filter(
        cells, lambda c: (c["count"] != 0) | (c.digests != 0) | (c.checks != 0)
    )


def _peel_sketch(table: Column, width: Column) -> Column:
    """Decode a difference table by removing the digests of all pure cells in each pass."""

    def build_state(table: Column, decoded: tuple[Column, Column]) -> Column:
        def find_pure_digests(count: int) -> Column:
            candidates = F.filter(table, lambda c: c["count"] == count)
            pure_cells = F.filter(
                candidates, lambda c: c.checks == _checksum(c.digests)
            )
            return F.array_distinct(pure_cells.digests)

        return make_struct(
            table=table,
            only_left=decoded[0],
            only_right=decoded[1],
            left=find_pure_digests(1),
            right=find_pure_digests(-1),
        )

    def peel(state: Column, _: Column) -> Column:
        removals = _build_cell_entries(state.left, -1, width), _build_cell_entries(
            state.right, 1, width
        )
        remaining = _sum_by_cell(F.concat(state.table, *removals))
        decoded = F.concat(state.only_left, state.left), F.concat(
            state.only_right, state.right
        )
        is_stalled = F.size(state.left) + F.size(state.right) == 0
        return F.when(is_stalled, state).otherwise(
            let(remaining, lambda table: build_state(table, decoded))
        )

    def build_result(state: Column) -> Column:
        return make_struct(
            only_left=F.sort_array(state.only_left),
            only_right=F.sort_array(state.only_right),
            complete=F.size(state.table) == 0,
        )

    empty_difference = empty_array("long"), empty_array("long")
    initial_state = let(table, lambda table: build_state(table, empty_difference))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEEL_PASSES)), initial_state, peel, build_result
    )


def _serialise_sketch(table: Column, cells: int) -> Column:
    """Serialise a table as ``cells|cell:count:digests:checks|...``, with digests and checks in hex."""

    def format_cell(c: Column) -> Column:
        return F.concat_ws(":", c.cell, c["count"], F.hex(c.digests), F.hex(c.checks))

    return F.concat_ws("|", F.lit(cells), F.transform(table, format_cell))


def _parse_sketch(serialised: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        digests, checksums = (F.conv(fields[i], 16, -10).cast("long") for i in (2, 3))
        return make_struct(
            cell=fields[0].cast("long"),
            count=fields[1].cast("int"),
            digests=digests,
            checks=checksums,
        )

    cell_strings = F.filter(F.split(serialised, r"\|"), lambda _, i: i > 0)
    return F.transform(cell_strings, lambda text: let(F.split(text, ":"), parse_cell))
