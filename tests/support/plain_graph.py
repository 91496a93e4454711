"""Reference implementation of connected components using breadth-first search."""

from collections import defaultdict


def groups_of(edges: list[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        components.append(component)
        unvisited -= component
    return components
