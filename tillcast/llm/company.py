"""Rows that share a key with others, found in one shuffle and constant memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _distinct(table: pa.Table, last: tuple | None) -> tuple[pa.Table, tuple | None]:
    """Of rows sorted by part and id, one of each, ``last`` being the one before them."""
    if table.num_rows == 0:
        return table, last
    parts, ids = table.column("part").to_numpy(), table.column("id").to_numpy()
    new = np.append((parts[0], ids[0]) != last, (parts[1:] != parts[:-1]) | (ids[1:] != ids[:-1]))
    return table.filter(pa.array(new)), (parts[-1], ids[-1])


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by part and id, those whose part has several ids; ``crowded`` from three on.

    Only the last one or two rows of a batch are held back, however large a group is.
    """
    held, full, last = None, None, None
    for batch in batches:
        table, last = _distinct(pa.Table.from_batches([batch]), last)
        table = table if held is None else pa.concat_tables([held, table])
        if table.num_rows == 0:
            continue
        parts = table.column("part").to_numpy()
        first = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
        rows = np.diff(np.append(first, len(parts)))
        total = rows.copy()
        if parts[0] == full:
            total[0] += 3
        crowded, keep = np.repeat(total >= 3, rows), np.repeat(total >= 2, rows)
        held, full = None, parts[-1]
        if total[-1] < 3:
            held, full = table.slice(int(first[-1])), None
            keep[first[-1] :] = False
        yield from table.append_column("crowded", pa.array(crowded)).filter(pa.array(keep)).to_batches()
    if held is not None and held.num_rows == 2:
        yield from held.append_column("crowded", pa.array([False, False])).to_batches()


def with_company(rows: DataFrame) -> DataFrame:
    """The rows whose ``part`` (long) occurs with more than one ``id`` (long), repeated rows once.

    ``crowded`` says that it occurs with at least three.
    """
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    ordered = rows.repartition("part").sortWithinPartitions("part", "id")
    return ordered.mapInArrow(_shared_only, f"{kinds}, crowded boolean")
