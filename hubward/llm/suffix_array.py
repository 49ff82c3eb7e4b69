"""Suffix arrays by induced sorting (Nong, Zhang and Chan, 2009), for one shard inside a task."""

import numpy as np

from hubward.llm.batches import sizes_to_offsets, run_starts, spread

_PENDING = -1
# Fewer ready slots than this are quicker to follow one by one than as an array.
_VECTORIZE_THRESHOLD = 96


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start of each suffix of non-negative symbols, in ascending order of the suffixes."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    symbols = np.append(text.astype(np.int32) + 1, np.int32(0))
    is_smaller = _classify_suffixes(symbols)
    leftmost = np.flatnonzero(is_smaller[1:] & ~is_smaller[:-1]) + 1

    by_substring = _induced_sort(
        symbols, is_smaller, leftmost[_stable_argsort(symbols[leftmost])]
    )
    names = _rank_lms_substrings(symbols, leftmost, by_substring)
    are_distinct = names.max(initial=-1) + 1 == len(names)
    order = _stable_argsort(names) if are_distinct else suffix_array(names)
    return _induced_sort(
        symbols, is_smaller, np.concatenate([leftmost[-1:], leftmost[order]])
    )


def permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """In text order, the bytes that each suffix shares with the one sorted before it.

    A value is one less than the value before it if both suffixes follow the same byte, so only the
    others are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(text)
    previous = np.full(size, size, np.int32)
    previous[suffixes[1:]] = suffixes[:-1]
    byte_before = np.concatenate(([-1], text), dtype=np.int16)
    irreducible = np.flatnonzero(byte_before[:-1] != byte_before.take(previous))
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _match_lengths(
        text, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def repeated_windows(text: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Mark each position whose next ``width`` bytes also start earlier.

    The text is cut into passages at ``offsets``, and both occurrences must lie within a passage.
    """
    suffixes = suffix_array(text)
    groups = np.cumsum(
        (permuted_lcp(text, suffixes) < width).take(suffixes), dtype=np.int32
    )
    fits = np.ones(len(text), bool)
    tails = np.minimum(np.diff(offsets), width - 1)
    fits[spread(offsets[1:] - tails, tails)] = False
    is_window = fits.take(suffixes)
    fits[np.minimum.reduceat(suffixes[is_window], run_starts(groups[is_window]))] = (
        False
    )
    return fits


def uint64_windows(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position and from the end as one integer, the first one lowest."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text) + 1, "<u8", padded, strides=(1,)).copy()


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one, which the next different symbol decides."""
    runs = run_starts(symbols)
    rises = np.append(np.diff(symbols[runs]) > 0, True)
    return np.repeat(rises, np.diff(runs, append=len(symbols)))


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF


def _induced_sort(
    symbols: np.ndarray, is_smaller: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """All suffixes but the sentinel's, ordered as well as these leftmost-smaller ones are."""
    upward = _scan(symbols, ~is_smaller[:-1], seeds)
    larger = upward[~is_smaller.take(upward)]
    return _scan(symbols.max() - symbols, is_smaller[:-1], larger[::-1])[::-1]


def _scan(symbols: np.ndarray, is_wanted: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Walk the buckets, appending each suffix's wanted predecessor to its symbol's bucket.

    A bucket holds its wanted suffixes and then its seeds. Whatever lies before the first pending
    slot is final, so that whole stretch is induced at once.
    """
    alphabet = symbols.max() + 1
    bucket_before = np.concatenate(
        ([-1], np.where(is_wanted, symbols[:-1], -1)), dtype=np.int32
    )
    wanted_before = sizes_to_offsets(
        np.bincount(bucket_before + 1, minlength=alphabet + 1)[1:]
    )
    seed_symbols = symbols.take(seeds)
    heads = wanted_before + sizes_to_offsets(
        np.bincount(seed_symbols, minlength=alphabet)
    )
    slots = np.full(heads[-1], _PENDING, np.int32)
    slots[wanted_before[1:].take(seed_symbols) + np.arange(len(seeds))] = seeds

    at, ready = 0, 0
    while at < len(slots):
        ahead = slots[at : at + 2 * ready + 1024]
        first = int(ahead.argmin())
        ready = first if ahead[first] == _PENDING else len(ahead)
        if ready < _VECTORIZE_THRESHOLD:
            ready = _VECTORIZE_THRESHOLD
            _append_sequential(slots.data, heads.data, bucket_before.data, at, ready)
        else:
            _append_vectorized(slots, heads, bucket_before, ahead[:ready])
        at += ready
    return slots


def _append_sequential(
    slots: memoryview, heads: memoryview, bucket_before: memoryview, at: int, count: int
) -> None:
    for suffix in slots[at : at + count]:
        if (bucket := bucket_before[suffix]) >= 0:
            slots[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _append_vectorized(
    slots: np.ndarray,
    heads: np.ndarray,
    bucket_before: np.ndarray,
    suffixes: np.ndarray,
) -> None:
    buckets = bucket_before.take(suffixes)
    (chosen,) = (buckets >= 0).nonzero()
    buckets = buckets.take(chosen)
    keys = heads.take(buckets) << 32 | chosen
    keys.sort()
    # Suffixes of one bucket start from the same head; a running maximum moves each one further on.
    turn = np.arange(len(keys))
    places = np.maximum.accumulate((keys >> 32) - turn) + turn
    slots[places] = suffixes.take(keys & 0xFFFFFFFF) - 1
    np.add.at(heads, buckets, 1)


def _rank_lms_substrings(
    symbols: np.ndarray, leftmost: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between leftmost-smaller positions; equal ones rank alike."""
    number_at = np.full(len(symbols), -1, np.int32)
    number_at[leftmost] = np.arange(len(leftmost))
    numbers = number_at.take(order)
    numbers = numbers[numbers >= 0]
    starts = leftmost.take(numbers)
    sizes = np.diff(leftmost).take(numbers) + 1

    alike = np.flatnonzero(sizes[1:] == sizes[:-1])
    sizes = sizes[alike]
    own = spread(starts[alike], sizes)
    differs = symbols.take(own) != symbols.take(
        own + np.repeat(np.diff(starts)[alike], sizes)
    )
    is_new = np.ones(len(numbers), bool)
    is_new[alike + 1] = np.logical_or.reduceat(differs, sizes_to_offsets(sizes)[:-1])
    names = np.empty(len(numbers), np.int32)
    names[numbers] = np.cumsum(is_new, dtype=np.int32) - 1
    return names


def _match_lengths(
    text: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """How many bytes match from each pair of positions. Pairs that go on take longer strides."""
    words = uint64_windows(text)
    limits = len(text) - np.maximum(first, second)
    lengths = _count_equal_low_bytes(words.take(first) ^ words.take(second)).astype(
        np.int64
    )
    going, stride = np.flatnonzero(lengths == 8), 8
    while len(going):
        steps = lengths[going, None] + np.arange(0, stride, 8)
        one, other = (
            words.take(side[going, None] + steps, mode="clip")
            for side in (first, second)
        )
        equal = _count_equal_low_bytes(one ^ other)
        matched = np.where(equal < 8, equal + np.arange(0, stride, 8), stride).min(
            axis=1
        )
        lengths[going] += matched
        going = going[(matched == stride) & (lengths[going] < limits[going])]
        stride *= 2
    return np.minimum(lengths, limits)


def _count_equal_low_bytes(differences: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~differences & (differences - 1)) >> 3
