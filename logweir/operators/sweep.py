"""Per-task kernel of `trailing_snapshots`: vectorized statistics for all frames in one slice."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PERCENTILE = 95


def compute_slice_snapshots(rows: pa.Table, micros: int) -> pa.Table:
    """Compute a snapshot of the trailing `micros` for each record that enters in this slice.

    Rows with a `received_at` enter or leave the frame in this slice. The other rows summarize the
    carryover records, which stay in the frame for the whole slice. In arrival order, frame `i` is
    `records[start[i]:stop[i]]` plus all carryover records.
    """
    is_record = rows["received_at"].is_valid().to_numpy()
    carryover = rows.filter(~is_record)
    # On ties, records that entered in an earlier slice sort first.
    arrival_order = [
        (name, "ascending") for name in ("received_at", "entry_id", "enters")
    ]
    records = rows.filter(is_record).sort_by(arrival_order)
    enters = records["enters"].to_numpy()
    arrivals = records["received_at"].cast(pa.int64()).to_numpy()
    start = np.searchsorted(arrivals, arrivals[enters] - micros)
    stop = np.flatnonzero(enters) + 1

    totals, status_counts, path_counts, time_counts = (
        carryover.filter(carryover[field].is_valid())
        for field in ("value_sum", "status", "path", "response_time")
    )
    record_times = records["response_time"].to_numpy()
    frame_sizes = stop - start + totals["n"].to_numpy().sum()
    time_sum = (
        _range_sums(record_times, start, stop) + totals["value_sum"].to_numpy().sum()
    )
    top_path, top_count = _top_path(records, path_counts, start, stop)
    return pa.table(
        {
            "entry_id": records["entry_id"].filter(enters),
            "total_requests": frame_sizes,
            "status_distribution": _status_distribution(
                records, status_counts, start, stop
            ),
            "top_path": top_path,
            "top_path_count": top_count,
            "avg_response_time": time_sum / frame_sizes,
            "p95_response_time": _value_at_rank(
                record_times, time_counts, start, stop, frame_sizes * PERCENTILE // 100
            ),
        }
    )


def _count_runs(field: str, records: pa.Table, carryover: pa.Table, start, stop):
    """Run-length encode the per-frame count of each value of `field`.

    Return the value, start frame, exclusive end frame and count of each run with a positive
    count, sorted by value.
    """
    values = pa.chunked_array(
        records[field].chunks + carryover[field].chunks, records[field].type
    )
    distinct = pc.unique(values).sort()
    codes = pc.index_in(values, distinct).to_numpy()
    index = np.arange(len(records))
    num_frames = len(start)
    entry_frame = np.r_[
        np.searchsorted(stop, index, "right"), np.zeros(len(carryover), int)
    ]
    exit_frame = np.r_[
        np.searchsorted(start, index, "right"), np.full(len(carryover), num_frames)
    ]
    weight = np.r_[np.ones(len(records), int), carryover["n"].to_numpy()]

    # Each value's deltas sum to zero, so a single cumulative sum works across all values.
    code = np.r_[codes, codes]
    frame = np.r_[entry_frame, exit_frame]
    order = np.lexsort((frame, code))
    code = code[order]
    frame = frame[order]
    count = np.cumsum(np.r_[weight, -weight][order])
    run = np.flatnonzero((count[:-1] > 0) & (frame[:-1] < frame[1:]))
    return distinct.take(code[run]), frame[run], frame[run + 1], count[run]


def _status_distribution(
    records: pa.Table, carryover: pa.Table, start, stop
) -> pa.Array:
    status, run_start, run_stop, count = _count_runs(
        "status", records, carryover, start, stop
    )
    length = run_stop - run_start
    run = np.repeat(np.arange(len(length)), length)
    frame = np.arange(len(run)) + (run_stop - np.cumsum(length))[run]
    run = run[np.argsort(frame, kind="stable")]
    offsets = np.r_[0, np.cumsum(np.bincount(frame, minlength=len(start)))]
    pairs = pa.StructArray.from_arrays(
        [status.take(run), count[run]], ["status", "count"]
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)


def _top_path(records: pa.Table, carryover: pa.Table, start, stop):
    """Return the most frequent path in each frame and its count.

    Uses a reverse sparse table: each run is covered by two power-of-two blocks, and each block
    pushes its best rank down to its two halves.
    """
    path, run_start, run_stop, count = _count_runs(
        "path", records, carryover, start, stop
    )
    ranking = np.argsort(-count, kind="stable")
    run_start = run_start[ranking]
    run_stop = run_stop[ranking]
    best_rank = np.full(len(start), len(ranking))
    for level in reversed(range(len(start).bit_length())):
        block_size = 1 << level
        best_rank[block_size:] = np.minimum(
            best_rank[block_size:], best_rank[:-block_size]
        )
        run_ranks = np.flatnonzero((run_stop - run_start) >> level == 1)
        np.minimum.at(best_rank, run_start[run_ranks], run_ranks)
        np.minimum.at(best_rank, run_stop[run_ranks] - block_size, run_ranks)
    return path.take(ranking[best_rank]), count[ranking[best_rank]]


def _range_sums(values, start, stop):
    """Sum `values` over each range `[start, stop)` using power-of-two blocks.

    Subtracting prefix sums would lose precision in every range after a very large value.
    """
    sums = np.zeros(len(start))
    position = start.copy()
    length = stop - start
    for level in range(len(values).bit_length()):
        block_size = 1 << level
        uses_block = length & block_size > 0
        sums[uses_block] += values[position[uses_block]]
        position[uses_block] += block_size
        values = values[:-block_size] + values[block_size:]
    return sums


def _value_at_rank(times, carryover: pa.Table, start, stop, rank):
    """Select the response time at `rank` in each frame, bit by bit as in a wavelet matrix."""
    all_times = np.r_[times, carryover["response_time"].to_numpy()]
    distinct, codes = np.unique(all_times, return_inverse=True)
    levels = len(distinct).bit_length()
    carryover_below = np.zeros((1 << levels) + 1, int)
    np.add.at(carryover_below, codes[len(times) :] + 1, carryover["n"].to_numpy())
    carryover_below = np.cumsum(carryover_below)

    codes = codes[: len(times)]
    prefix = np.zeros(len(rank), int)
    rank = rank - (pc.min(carryover["below"]).as_py() or 0)
    for level in reversed(range(levels)):
        is_low = (codes >> level) & 1 == 0
        cum_low = np.r_[0, np.cumsum(is_low)]
        mid = prefix + (1 << level)
        low_count = (
            cum_low[stop]
            - cum_low[start]
            + carryover_below[mid]
            - carryover_below[prefix]
        )
        is_high = rank >= low_count
        rank = np.where(is_high, rank - low_count, rank)
        prefix = np.where(is_high, mid, prefix)
        start = np.where(is_high, cum_low[-1] + start - cum_low[start], cum_low[start])
        stop = np.where(is_high, cum_low[-1] + stop - cum_low[stop], cum_low[stop])
        codes = np.r_[codes[is_low], codes[~is_low]]
    return distinct[prefix]
