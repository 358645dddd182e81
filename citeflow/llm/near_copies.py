"""Near copies by MinHash, joined through an inverted index of signature coordinates.

Every text gets a signature of COORDINATES minima over its word shingles.  Two
texts of similarity 0.8 agree in at least LEAST_MATCHES coordinates, all but
about once in a hundred thousand pairs.  Each text is posted under its
coordinate-value pairs, and the count of agreements is bounded without
merging whole lists:

* *prefix*: texts that agree LEAST_MATCHES times share one of the rarest
  COORDINATES - LEAST_MATCHES + 1 values of each, so only those are merged;
* *skip*: values that nobody else has can't be shared, and texts with too few
  shared values drop out at once, which most texts do.

No list is expanded into pairs.  The text with the most widely shared
signature leads the lists it is in; members are compared with their leader,
and only those that differ from it are compared with the other members, one
pair of blocks per task.  Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.llm.documents import map_texts
from citeflow.llm.shingles import Words, batches, mix
from citeflow.operators.graph import component_labels
from citeflow.session import durable

SHINGLE_WORDS = 4
#: Per cent of the union that two texts must share.
LEAST_SIMILARITY = 80

COORDINATES = 48
#: Of COORDINATES draws at 0.8 each, fewer than this many succeed once in about 10^5 times.
LEAST_MATCHES = 26
#: Members in a block; a task compares those of two blocks at most.
BLOCK_MEMBERS = 4000
#: Tasks with fewer rows are compared together, up to so many hashes at once.
SMALL_TASK_ROWS = 32
HASHES_AT_ONCE = 2_000_000

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_OFFSETS = mix(np.arange(101, COORDINATES + 101, dtype=np.uint64))

SIGNATURE_COLUMNS = "n_shingles long, set_key binary, signature array<int>"


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Number of distinct shingles, a digest of their set, and the signature of every text."""

    def sign(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts, keys, rows = [], [], []
            for _, run in batches(frame["text"].tolist()):
                hashes, bounds = Words(run).shingles(shingle_words)
                sizes = np.diff(bounds)
                signed = np.zeros((len(run), COORDINATES), dtype=np.int32)
                full = np.flatnonzero(sizes)
                if len(full):
                    for k in range(COORDINATES):
                        minima = np.minimum.reduceat((hashes ^ _OFFSETS[k]) * _FACTORS[k], bounds[full])
                        signed[full, k] = (minima >> np.uint64(32)).astype(np.uint32).view(np.int32)
                for i, size in enumerate(sizes):
                    own = np.unique(hashes[bounds[i] : bounds[i + 1]])
                    counts.append(len(own))
                    keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if size else None)
                    rows.append(signed[i] if size else None)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_shingles": counts, "set_key": keys, "signature": rows})

    return map_texts(docs, sign, SIGNATURE_COLUMNS)


def shingle_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The distinct shingle hashes of every text."""

    def sets(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = []
            for _, run in batches(frame["text"].tolist()):
                hashes, bounds = Words(run).shingles(shingle_words)
                own += [np.unique(hashes[bounds[i] : bounds[i + 1]]).view(np.int64) for i in range(len(run))]
            yield pd.DataFrame({"member": frame["doc_id"].astype("Int64"), "hashes": own})

    return docs.select("doc_id", "text").mapInPandas(sets, "member long, hashes array<long>")


def led_groups(signed: DataFrame) -> DataFrame:
    """(leader, member) for all texts that share a prefix value, without pairing members."""
    key = F.expr("shiftleft(cast(pos as bigint), 32) + (cast(col as bigint) & 4294967295L)")
    postings = signed.select("member", F.posexplode("signature")).select("member", key.alias("key"))
    shared = postings.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    # A text's values that nobody shares come first in its prefix.
    prefix_values = F.size("values") - LEAST_MATCHES + 1
    prefixes = (
        postings.join(shared, "key")
        .groupBy("member")
        .agg(F.array_sort(F.collect_list(F.struct("texts", "key"))).alias("values"), F.sum("texts").alias("weight"))  # at most COORDINATES values
        .where(prefix_values > 0)
        .select("member", "weight", F.explode(F.slice("values", F.lit(1), prefix_values)).alias("value"))
        .select("member", "weight", F.col("value.key").alias("key"))
    )
    prefixes = durable(prefixes)
    leaders = prefixes.groupBy("key").agg(F.max(F.struct("weight", "member")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return prefixes.join(leaders, "key").select(F.col("first.member").alias("leader"), "member").distinct()


def links_around(block: pd.DataFrame) -> list[tuple[int, int]]:
    """Links of strays to other members; one per component that a stray joins.

    Takes the members of one block (`own`), whose strays are compared with all
    of them, or of two, where strays of the first are compared with the second.
    """
    members, own_block = block["member"].to_numpy(), block["own"].to_numpy()
    sizes = np.array([len(h) for h in block["hashes"]])
    first = own_block == own_block.min()
    others = np.arange(len(members)) if first.all() else np.flatnonzero(~first)
    flat = np.concatenate([block["hashes"].iat[i] for i in others])
    owner = np.repeat(others, sizes[others])
    order = np.argsort(flat, kind="stable")
    values, owners = flat[order], owner[order]
    stray = block["stray"].to_numpy()
    component = np.where(stray, np.arange(1, len(members) + 1), 0)
    found = []
    for x in np.flatnonzero(stray & first):
        own = block["hashes"].iat[x]
        low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        if 100 * np.count_nonzero(high - low > int(first.all())) < LEAST_SIMILARITY * sizes[x]:
            continue  # too many of its shingles are in no other member
        common = np.bincount(np.concatenate([owners[a:b] for a, b in zip(low, high, strict=True)]), minlength=len(members))
        alike = np.flatnonzero(100 * common >= LEAST_SIMILARITY * (sizes + sizes[x] - common))
        for joined in np.unique(component[alike]):
            if joined != component[x]:
                found.append((members[x], members[alike[component[alike] == joined][0]]))
                component[component == joined] = component[x]
    return found


def links_in_small_tasks(rows: pd.DataFrame, task: np.ndarray) -> list[tuple[int, int]]:
    """All links of strays within each of many small tasks, found in one go."""
    sizes = np.array([len(h) for h in rows["hashes"]])
    flat, owner = np.concatenate(rows["hashes"].tolist()), np.repeat(np.arange(len(rows)), sizes)
    order = np.lexsort((flat, task[owner]))
    owner, values = owner[order], flat[order]
    new = np.append(True, (values[1:] != values[:-1]) | (task[owner[1:]] != task[owner[:-1]]))
    run, shared = np.cumsum(new), []
    for step in range(1, SMALL_TASK_ROWS):  # members that have a hash in common lie side by side
        here = np.flatnonzero(run[step:] == run[:-step])
        if not len(here):
            break
        pair = np.sort(np.stack([owner[here], owner[here + step]]), axis=0)
        shared.append(pair[0] * len(rows) + pair[1])
    if not shared:
        return []
    pairs, common = np.unique(np.concatenate(shared), return_counts=True)
    x, y = pairs // len(rows), pairs % len(rows)
    stray, members = rows["stray"].to_numpy(), rows["member"].to_numpy()
    alike = (stray[x] | stray[y]) & (100 * common >= LEAST_SIMILARITY * (sizes[x] + sizes[y] - common))
    return list(zip(members[x[alike]], members[y[alike]], strict=True))


def links_by_task(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of all tasks (leader, low, high) in rows sorted by them; most are too small for a call of their own."""

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[["leader", "low", "high"]].to_numpy()
        new = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        task, starts = np.cumsum(new) - 1, np.flatnonzero(new)
        members = np.diff(np.append(starts, len(rows)))
        found = []
        for start, n in zip(starts[members >= SMALL_TASK_ROWS], members[members >= SMALL_TASK_ROWS], strict=True):
            found += links_around(rows.iloc[start : start + n])
        small = np.flatnonzero(members[task] < SMALL_TASK_ROWS)
        if len(small):
            hashes = np.cumsum(rows["hashes"].iloc[small].map(len).to_numpy())
            part = (hashes // HASHES_AT_ONCE)[np.searchsorted(task[small], task[small])]  # that of the task's first member
            for own in np.split(small, np.flatnonzero(np.diff(part)) + 1):
                found += links_in_small_tasks(rows.iloc[own], task[own])
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    waiting: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        keys = frame[["leader", "low", "high"]].to_numpy()
        last = int(np.argmax((keys == keys[-1]).all(axis=1)))  # the last task can go on in the next frame
        if last or (waiting and tuple(waiting[-1][["leader", "low", "high"]].iloc[-1]) != tuple(keys[0])):
            yield linked(pd.concat([*waiting, frame.iloc[:last]], ignore_index=True))
            waiting = []
        waiting.append(frame.iloc[last:])
    if waiting:
        yield linked(pd.concat(waiting, ignore_index=True))


def dealt_members(compared: DataFrame, block_members: int) -> DataFrame:
    """The members of every group with strays, dealt into tasks (leader, low, high) of one block or two.

    Strays and other members have blocks of their own, strays the first ones.
    Every block of strays meets itself and each other block once, so a task's
    size doesn't depend on how many strays there are.  A group that fits one
    block is one task.
    """
    groups = compared.groupBy("leader").agg(F.count(F.lit(1)).alias("members"), F.count_if("stray").alias("strays")).where("strays > 0 and members > 2")
    small = F.col("members") <= block_members
    stray_blocks = F.when(small, 1).otherwise(F.ceil(F.col("strays") / block_members)).cast("int")
    other_blocks = F.when(small, 0).otherwise(F.ceil((F.col("members") - F.col("strays")) / block_members)).cast("int")
    blocks = groups.select("leader", stray_blocks.alias("n_stray"), other_blocks.alias("n_other"))
    place = F.xxhash64("member")
    own = F.when(F.col("stray") | (F.col("n_other") == 0), F.pmod(place, "n_stray")).otherwise(F.col("n_stray") + F.pmod(place, F.greatest("n_other", F.lit(1))))
    met = F.when(F.col("stray"), F.col("n_stray") + F.col("n_other")).otherwise(F.col("n_stray"))
    return (
        compared.join(blocks, "leader")
        .select("leader", "member", "stray", own.cast("int").alias("own"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
        .select("leader", "member", "stray", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def confirmed_links(groups: DataFrame, sets: DataFrame, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """Links (a, b) that connect all texts of a group that are alike, as far as they are."""
    lead = sets.select(F.col("member").alias("leader"), F.col("hashes").alias("leading"))
    common = F.size(F.array_intersect("hashes", "leading"))
    alike = 100 * common >= LEAST_SIMILARITY * (F.size("hashes") + F.size("leading") - common)
    compared = durable(groups.join(sets, "member").join(lead, "leader").select("leader", "member", (~alike).alias("stray")))
    direct = compared.where("not stray and leader != member").select(F.col("leader").alias("a"), F.col("member").alias("b"))

    dealt = dealt_members(compared, block_members)
    task = ["leader", "low", "high"]
    others = dealt.join(sets, "member").repartition(*task).sortWithinPartitions(*task).mapInPandas(links_by_task, "a long, b long")
    return direct.unionByName(others)


def find_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its component of near copies, named by the smallest doc_id in it.

    A text of fewer words than a shingle has its word sequence as its only
    shingle; null texts and texts without words have none and are linked with
    nothing, and neither are rows with a null id, whose component is null and
    which stay.  Rows that repeat an id belong to one component.  Other columns
    are ignored.
    """
    signed = durable(signatures(docs, shingle_words))
    same_set = durable(
        signed.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("member"), F.first("signature").alias("signature"))
    )
    groups = durable(led_groups(same_set))
    involved = groups.select("member").distinct()
    sets = durable(shingle_sets(docs.join(involved, docs["doc_id"] == involved["member"], "left_semi")))
    components = component_labels(confirmed_links(groups, sets))
    named = same_set.join(components, same_set["member"] == components["node"], "left").select("set_key", F.coalesce("component", "member").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
