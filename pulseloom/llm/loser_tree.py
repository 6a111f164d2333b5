"""K-way merge of sorted string runs that avoids comparing known common prefixes again.

This is the LCP-aware loser tree of Bingmann, Eberle and Sanders (2017). Each node stores the loser
of its comparison and the length of its longest common prefix (LCP) with the winner. On the path to
the root, the string with the longer LCP with the last output is the smaller one. Bytes are compared
only when the LCPs are equal, starting after the common prefix.
"""

from collections.abc import Iterator, Sequence

# (LCP length with the previous string, string, string ID)
Entry = tuple[int, bytes, int]

_EXHAUSTED: Entry = (-1, b"", -1)


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Yield the entries of all runs in sorted order, each with its LCP with the previous entry.

    The first entry of every run must have an LCP of 0.
    """
    n_runs = len(runs)
    strings, string_ids = [b""] * n_runs, [0] * n_runs
    losers: list[int | None] = [None] * n_runs
    loser_lcps = [0] * n_runs
    paths = [
        [leaf >> level for level in range(1, leaf.bit_length())]
        for leaf in range(n_runs, 2 * n_runs)
    ]
    pending_runs = iter(range(n_runs))
    run = next(pending_runs, None)

    while run is not None:
        lcp, strings[run], string_ids[run] = next(runs[run], _EXHAUSTED)
        for node in paths[run]:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                # During initialisation, store this run until the sibling subtree has a winner.
                losers[node], loser_lcps[node] = run, lcp
                run = next(pending_runs)
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                current = strings[run]
                other = strings[other_run]
                offset = lcp
                try:
                    while current[offset] == other[offset]:
                        offset += 1
                    is_greater = current[offset] > other[offset]
                except IndexError:
                    is_greater = len(current) > len(other)
                loser_lcps[node] = offset
                if is_greater:
                    losers[node], run = run, other_run
        else:
            if lcp < 0:
                return
            yield lcp, strings[run], string_ids[run]
