"""Brute-force reference implementations of the graph operators."""


def compute_clusters(values_by_id: dict) -> list[tuple]:
    """Cluster IDs connected by shared values and return ``(id, smallest id in cluster, cluster size)`` for each."""
    clusters: list[tuple[set, set]] = []
    for node, values in values_by_id.items():
        members, cluster_values = {node}, set(values)
        for cluster in [cluster for cluster in clusters if cluster[1] & cluster_values]:
            clusters.remove(cluster)
            members, cluster_values = members | cluster[0], cluster_values | cluster[1]
        clusters.append((members, cluster_values))
    return [
        (node, min(members), len(members))
        for members, _ in clusters
        for node in members
    ]


def walk_successors(successors: dict) -> list[tuple]:
    """Follow each ID's successor chain and return ``(id, status, final id, hop count)`` for each."""
    results = []
    for start in successors:
        path = [start]
        while (next_id := successors[path[-1]]) in successors and next_id not in path:
            path.append(next_id)
        if next_id in path:
            results.append((start, "cycle", None, None))
        else:
            results.append(
                (
                    start,
                    "resolved" if next_id is None else "dangling",
                    path[-1],
                    len(path) - 1,
                )
            )
    return results
