"""Brute-force reference implementations of what the library computes with Spark."""

import math
import statistics
from collections import defaultdict
from collections.abc import Iterable

WHITE_SPACE = "".join(map(chr, range(0x21)))


def parse_csv_line(line: str) -> list[str | None] | None:
    """Parse a CSV line character by character. Return ``None`` if text follows a closing quote."""
    fields, position = [], 0
    while position <= len(line):
        value = ""
        if line.startswith('"', position):
            position += 1
            while position < len(line) and line[position] != '"':
                position += line.startswith(('\\"', "\\\\"), position)
                value += line[position]
                position += 1
            position += 1
            if line[position : position + 1] not in ("", ","):
                return None
        else:
            value = line[position:].partition(",")[0]
            position += len(value)
        fields.append(value or None)
        position += 1
    return fields


def connected_groups(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return each id with the minimum id and the size of its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_by_node: dict[int, tuple] = {}
    for start in ids:
        if start in component_by_node:
            continue
        component, frontier = set(), {start}
        while frontier:
            component |= frontier
            frontier = {
                dst for node in frontier for dst in neighbours[node]
            } - component
        component_by_node |= dict.fromkeys(component, (min(component), len(component)))
    return [(node, *component) for node, component in component_by_node.items()]


def clipped_limits(amounts: list[float]) -> tuple:
    """Apply iterative 3-sigma clipping to the log amounts.

    Return the retained and removed row counts, the number of iterations that removed rows,
    and the final lower and upper bounds.
    """
    log_amounts, iterations = [math.log(amount) for amount in amounts], 0
    while True:
        mean, max_deviation = statistics.fmean(log_amounts), 3 * statistics.pstdev(
            log_amounts
        )
        inliers = [
            value for value in log_amounts if abs(value - mean) <= max_deviation + 1e-9
        ]
        if len(inliers) == len(log_amounts):
            bounds = math.exp(mean - max_deviation), math.exp(mean + max_deviation)
            return len(inliers), len(amounts) - len(inliers), iterations, *bounds
        log_amounts, iterations = inliers, iterations + 1
