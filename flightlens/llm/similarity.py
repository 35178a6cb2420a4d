"""Links between similar sets: shared MinHash bands propose them, the full sets confirm them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.components import connected_components
from flightlens.llm.storage import rows_that_may_match, stored
from flightlens.llm.text_hashing import mix

#: Slots in which the elements of open sets are counted.
SLOTS = 1 << 20
#: Sets of a very common element that are dealt into one block.
BLOCK = 5_000
#: Filed sets that a task reads before it compares them, and pairs that it looks at in one go.
ENTRIES_AT_ONCE = 200_000
PAIRS_AT_ONCE = 1_000_000
#: A group of open sets that one task compares has at most so many sets and characters or elements.
GROUP_SETS = 10_000
GROUP_SIZE = 4_000_000
#: 64-bit words of a set's parities.
PARITIES = 32
#: Columns of a filed set: under which element and after which other one, which set of which
#: component, its size and that of its largest partner.
ENTRY = ["element", "before", "node", "component", "size", "largest"]

Batches = Iterator[pa.RecordBatch]


def shared_buckets(bands: DataFrame) -> DataFrame:
    """``bucket, node, weight`` of the buckets with two nodes or more, from ``node, bands``.

    A node may have several rows with the same bands.  ``weight`` is how many nodes share buckets
    with the node.  The text that a family of near copies was made from is closer to each copy than
    they are to each other, so it has the most.
    """
    entries = bands.select("node", F.explode("bands").alias("bucket"))
    ends = entries.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    shared = stored(ends.where("low <> high").select("bucket"), "shared")
    # Most buckets have a single node, so few entries are shuffled again.
    several = rows_that_may_match(entries, "bucket", shared).distinct()
    entries = stored(several.join(shared, "bucket"), "buckets")
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("n"))
    weights = entries.join(sizes, "bucket").groupBy("node").agg(F.sum("n").alias("weight"))
    return stored(entries.join(weights, "node"), "buckets")


def similar_components(
    buckets: DataFrame,
    percent: int,
    confirmed: Callable[[DataFrame], DataFrame],
    sets_of: Callable[[DataFrame], DataFrame],
    elements_of: Callable[[Batches], Batches] = iter,
    size: Column | None = None,
) -> DataFrame:
    """Components of the nodes whose sets have a Jaccard similarity of ``percent`` or more.

    ``confirmed`` takes pairs ``a, b`` of nodes and returns those that are similar enough;
    ``sets_of`` takes ``node, component`` and returns ``node, component, elements``, or what
    ``elements_of`` makes that of in the tasks.  Returns ``node, component`` for each node that has a
    link; the component is its smallest node.

    Each bucket is searched as a star: its node of most weight is compared with the others, which
    are fewer pairs than nodes.  Where this leaves the others in one component, no further pair of
    the bucket can matter.  The nodes of the remaining buckets are somewhat similar, but mostly not
    enough.  ``_open_pairs`` finds every pair of them that can still be similar enough.

    With ``size``, what a row of ``sets_of`` weighs in a task, nodes that buckets join directly or
    through others form a group, and each task compares the sets of its groups.  So a set is moved
    once, and no more links come back than there are nodes.  ``_open_pairs`` then searches only the
    groups that are too large for a task.  Similar nodes of different groups are not linked.
    """
    heaviest = buckets.groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("centre"))
    stars = buckets.join(heaviest, "bucket").where("node <> centre.node")
    links = stored(confirmed(_pairs(stars, "centre.node")), "links")
    components = connected_components(links)
    unsettled = _unsettled(stars, components)
    nodes = stored(unsettled.select("node", "component").distinct(), "open")
    if nodes.isEmpty():
        return components
    links = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    if size is not None:
        groups = connected_components(unsettled.select(F.col("component").alias("a"), F.col("low").alias("b")))
        groups = groups.select(F.col("node").alias("component"), F.col("component").alias("group"))
        # A group's smallest component has no row of its own.
        grouped = nodes.join(groups, "component", "left").withColumn("group", F.coalesce("group", "component"))
        sets = stored(sets_of(grouped), "sets")
        sizes = sets.groupBy("group").agg(F.count("*").alias("sets"), F.sum(size).alias("size"))
        too_large = (F.col("sets") > GROUP_SETS) | (F.col("size") > GROUP_SIZE)
        large = stored(sizes.where(too_large).select("group"), "large")
        small = sets.join(F.broadcast(large), "group", "left_anti")
        small = small.repartition("group").sortWithinPartitions("group")
        found = small.mapInArrow(_links_in_groups(percent, elements_of), "a long, b long")
        links = links.unionByName(stored(found, "links"))
        nodes = sets.join(F.broadcast(large), "group", "left_semi").select("node", "component")
    if size is None or not large.isEmpty():
        links = links.unionByName(stored(confirmed(_open_pairs(nodes, sets_of, percent, elements_of)), "links"))
    return connected_components(links)


def _links_in_groups(percent: int, elements_of: Callable[[Batches], Batches]) -> Callable:
    """Links ``a, b`` that join the components of each group, from sets sorted by ``group``."""

    def search(batches: Batches) -> Batches:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            groups = batch["group"].to_numpy()
            starts = np.flatnonzero(np.diff(groups, prepend=groups[:1]) != 0)
            for start, stop in zip([0, *starts], [*starts, len(batch)], strict=True):
                if held and held[0]["group"][0].as_py() != groups[start]:
                    yield _links_of_group(pa.Table.from_batches(elements_of(iter(held))), percent)
                    held = []
                held.append(batch.slice(start, stop - start))
        if held:
            yield _links_of_group(pa.Table.from_batches(elements_of(iter(held))), percent)

    return search


def _parities(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set, whether an odd number of its elements falls on each of ``PARITIES`` * 64 places.

    Common elements cancel out, so two sets differ in at most as many places as they do in elements.
    """
    places = PARITIES * 64
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = row * places + (mix(elements.view(np.uint64)) % np.uint64(places)).astype(np.int64)
    odd = (np.bincount(at, minlength=len(sizes) * places) & 1).astype(bool)
    return np.packbits(odd).view(np.uint64).reshape(len(sizes), PARITIES)


def _links_of_group(sets: pa.Table, percent: int) -> pa.RecordBatch:
    """Links between similar sets of different components, as few as join these components."""
    sets = sets.combine_chunks()
    lengths = pc.list_value_length(sets["elements"]).to_numpy().astype(np.int64)
    order = np.argsort(lengths, kind="stable")
    sets, size = sets.take(pa.array(order)), lengths[order]
    node, component = sets["node"].to_numpy(), sets["component"].to_numpy().copy()
    elements = pc.list_flatten(sets["elements"]).to_numpy()
    ends = np.cumsum(size)
    step = 1000
    parities = np.concatenate(
        [
            _parities(elements[ends[k] - size[k] : ends[min(k + step, len(size)) - 1]], size[k : k + step])
            for k in range(0, len(size), step)
        ]
    )
    # Sets are compared with larger ones, up to the size that can still be similar enough.
    last = np.searchsorted(size, size * 100 // percent, "right")
    links = []
    for one in range(len(size)):
        others = one + 1 + np.flatnonzero(component[one + 1 : last[one]] != component[one])
        apart = np.bitwise_count(parities[others] ^ parities[one]).sum(axis=1, dtype=np.int64)
        near = others[apart * (100 + percent) <= (size[others] + size[one]) * (100 - percent)]
        own = elements[ends[one] - size[one] : ends[one]]
        for other in near:
            if component[one] == component[other]:
                continue
            theirs = elements[ends[other] - size[other] : ends[other]]
            shared = len(np.intersect1d(own, theirs, assume_unique=True))
            if shared * 100 >= (size[one] + size[other] - shared) * percent:
                links.append((node[one], node[other]))
                component[component == component[other]] = component[one]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _open_pairs(
    nodes: DataFrame,
    sets_of: Callable[[DataFrame], DataFrame],
    percent: int,
    elements_of: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Pairs ``a, b`` of ``node, component`` that may be similar enough, from different components.

    No pair that is similar enough is missing.  All sets are put in one order, rare elements first.
    The first element that two sets share then bounds how many they can share: what is left of
    either set from there on.  So a set is filed under its first few elements only, and from each
    place follows the largest partner that it still allows.  In a family of near copies that differ
    by elements of their own, these come first, and the common ones come too late to be filed.

    The filed sets are by far the largest table of the search, so they are shuffled once, by element,
    and each task compares the sets of its elements.  Similar sets have many elements in common, which
    mostly follow each other in both; a pair is named at the first element of such a run alone.
    """
    sets = stored(sets_of(nodes), "sets")
    counts = np.zeros(SLOTS, np.int64)
    slots = sets.mapInArrow(lambda batches: _slot_counts(elements_of(batches)), "slot int, n long")
    table = slots.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()  # at most ``SLOTS`` rows
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    first_elements = _first_elements(percent, counts.astype(np.int32))
    entries = sets.mapInArrow(
        lambda batches: first_elements(elements_of(batches)),
        "element long, before long, node long, component long, size int, largest int",
    )
    by_element = entries.repartition("element").sortWithinPartitions("element")
    return by_element.mapInArrow(_pairs_by_element(percent), "a long, b long").distinct()


def _slots(elements: np.ndarray) -> np.ndarray:
    return (elements.view(np.uint64) >> np.uint64(20)).astype(np.int64) % SLOTS


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many elements fall into each slot."""
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        counts += np.bincount(_slots(batch["elements"].flatten().to_numpy()), minlength=SLOTS)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])


def _first_elements(percent: int, counts: np.ndarray) -> Callable:
    """The elements of each set under which a set that is similar enough can be found."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                elements = part["elements"].flatten().to_numpy()
                sizes = part["elements"].value_lengths().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(part)), sizes)
                common = counts[_slots(elements)]
                order = np.lexsort((elements, common, row))
                place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                size = sizes[row]
                # Two sets of sizes m and n are similar enough if they share
                # percent * (m + n) / (100 + percent) elements; ``left`` is what they can still share.
                left = size - place
                largest = left * (100 + percent) // percent - size
                kept = np.flatnonzero((left * 100 >= size * percent) & (common[order] > 1))
                nodes = part["node"].to_numpy()[row[kept]]
                filed = elements[order][kept]
                before = np.append(0, filed)[:-1]
                before[np.diff(row[kept], prepend=-1) != 0] = 0  # the first of its set
                keys, copies = _group_keys(filed, nodes, common[order][kept])
                kept = kept[copies]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys),
                        pa.array(before[copies]),
                        pa.array(nodes[copies]),
                        part["component"].take(pa.array(row[kept])),
                        pa.array(size[kept].astype(np.int32)),
                        pa.array(largest[kept].astype(np.int32)),
                    ],
                    ENTRY,
                )

    return file


def _group_keys(elements: np.ndarray, nodes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the groups in which sets of an element meet, and the entry that each key is for.

    The sets of most elements are one group.  Those of a very common element are dealt into blocks,
    and every two blocks meet in a group of their own, so that no task compares them all.
    """
    blocks = -(-common.astype(np.int64) // BLOCK)
    entry = np.repeat(np.arange(len(blocks)), blocks)
    blocks_of = blocks[entry]
    other = np.arange(len(entry)) - (np.cumsum(blocks) - blocks)[entry]
    own = (mix(nodes.view(np.uint64))[entry] % blocks_of.astype(np.uint64)).astype(np.int64)
    meeting = np.minimum(own, other) * blocks_of + np.maximum(own, other)
    return elements[entry] ^ mix(meeting.view(np.uint64)).view(np.int64), entry


def _pairs_by_element(percent: int) -> Callable:
    """Pairs that may be similar enough, from entries sorted by element."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ENTRIES_AT_ONCE:
                table = pa.Table.from_batches(held).combine_chunks()
                elements = table["element"].to_numpy()
                last = int(np.searchsorted(elements, elements[-1]))  # its group may go on
                yield from _pairs_in_groups(table.slice(0, last), percent)
                held = table.slice(last).to_batches()
        if held:
            yield from _pairs_in_groups(pa.Table.from_batches(held), percent)

    return compare


def _pairs_in_groups(entries: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of sets with a common element, from different components and of fitting sizes.

    The larger set of a pair looks for the smaller one.  Members of the component that has most of
    an element's sets are compared with the others alone.  Two sets that are filed under the same
    element before this one have met there, where larger partners were allowed still.
    """
    if not len(entries):
        return
    element, before, node, component, size, largest = (entries[name].to_numpy() for name in ENTRY)
    size, largest = size.astype(np.int64), largest.astype(np.int64)
    group = np.cumsum(np.diff(element, prepend=element[:1]) != 0)
    side = 2 * group + _of_main_component(group, component)

    listed = np.flatnonzero(largest >= size)
    places = (side[listed] << 32) + size[listed]
    order = np.argsort(places)
    listed, places = listed[order], places[order]

    smallest, most = -(-size * percent // 100), np.minimum(size, largest)
    looking = np.flatnonzero(smallest <= most)
    # All look among the smaller components' sets, and these also among the main one's.
    looking = np.concatenate([looking, looking[side[looking] % 2 == 0]])
    among = 2 * group[looking]
    among[np.count_nonzero(smallest <= most) :] += 1
    first = np.searchsorted(places, (among << 32) + smallest[looking])
    found = np.searchsorted(places, (among << 32) + most[looking], "right") - first
    total = np.append(0, np.cumsum(found))
    start = 0
    while start < len(looking):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + PAIRS_AT_ONCE, "right")) - 1)
        one = np.repeat(np.arange(start, stop), found[start:stop])
        other = listed[np.arange(total[start], total[stop]) - total[one] + first[one]]
        one = looking[one]
        fits = (component[one] != component[other]) & (size[one] <= largest[other])
        fits &= (before[one] != before[other]) | (before[one] == 0)
        one, other = node[one[fits]], node[other[fits]]
        if len(one):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other))], ["a", "b"]
            )
        start = stop


def _of_main_component(group: np.ndarray, component: np.ndarray) -> np.ndarray:
    """Whether each entry is of the component that has the most entries of its group."""
    order = np.lexsort((component, group))
    groups, components = group[order], component[order]
    changes = (np.diff(groups, prepend=-1) != 0) | (np.diff(components, prepend=components[:1]) != 0)
    starts = np.flatnonzero(changes)
    lengths, groups = np.diff(np.append(starts, len(order))), groups[starts]
    by_length = np.lexsort((lengths, groups))
    longest = by_length[np.diff(groups[by_length], append=-1) != 0]
    main = np.zeros(len(starts), bool)
    main[longest] = True
    out = np.empty(len(order), bool)
    out[order] = np.repeat(main, lengths)
    return out


def _pairs(stars: DataFrame, centre: str) -> DataFrame:
    pair = F.least(centre, "node").alias("a"), F.greatest(centre, "node").alias("b")
    return stars.select(*pair).distinct()


def with_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with what the table ``node, content`` has for them, as ``in_a, in_b``."""
    pairs = stored(pairs, "pairs")
    for end in ("a", "b"):
        own = rows_that_may_match(contents, "node", pairs.select(end))
        pairs = pairs.join(own.select(F.col("node").alias(end), F.col("content").alias(f"in_{end}")), end)
    return pairs


def similar_sets(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets (``node, elements``, distinct) are similar enough."""
    shared = F.size(F.array_intersect("in_a", "in_b"))
    return (
        with_contents(pairs, sets.withColumnRenamed("elements", "content"))
        .withColumns({"n_a": F.size("in_a"), "n_b": F.size("in_b")})
        # Sets of too different sizes cannot be similar enough.
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .withColumn("shared", shared)
        .where(F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * percent)
        .select("a", "b")
    )


def _unsettled(entries: DataFrame, components: DataFrame) -> DataFrame:
    """``bucket, node, weight, component, low`` of the buckets whose nodes are in several components.

    ``low`` is the bucket's smallest component.
    """
    named = (
        entries.select("bucket", "node", "weight")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    several = named.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    )
    return stored(named.join(several.where("low <> high").select("bucket", "low"), "bucket"), "buckets")
