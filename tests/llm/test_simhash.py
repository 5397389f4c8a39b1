"""Near-duplicate groups against brute force over all pairs of fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from ledgerloom.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, component_id string"


def _plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def _components(prints, ids):
    left, out = set(range(len(prints))), {}
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            i = todo.pop()
            group.add(i)
            near = {j for j in left if (prints[i] ^ prints[j]).bit_count() <= 4}
            left -= near
            todo += near
        named = [ids[i] for i in group if ids[i] is not None]
        out.update(dict.fromkeys(group, min(named) if named else None))
    return out


def test_groups_match_brute_force_with_odd_rows(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}É" if i % 9 == 0 else f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t ", "One", "one", "a b c", "A  B c", "x " * 3000]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(20, 300))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            changed = list(words)
            changed[rng.randrange(len(words))] = "edit"
            texts.append("\n".join(changed))
    ids = [None if i == 20 else i * 7 % 1000 for i in range(len(texts))]
    rows = [(d, t, "extra", "extra") for d, t in zip(ids, texts)]
    rows.append(rows[12])
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [_plain_fingerprint(r[1]) for r in rows]
    groups = _components(prints, [r[0] for r in rows])
    want = sorted((str(r[0]), p, str(groups[i])) for i, (r, p) in enumerate(zip(rows, prints)))
    assert sorted((str(r.doc_id), r.fingerprint & (1 << 64) - 1, str(r.component_id)) for r in got) == want
    kept = simhash.one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint", "component_id"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, set(groups.values())))


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    rng = random.Random(8)
    first, second, third, fourth = (" ".join(f"w{rng.randint(0, 900)}" for _ in range(80)) for _ in range(4))
    rows = [(None, first), (None, first), (None, second), (5, second), (5, second), (7, second), (None, third), (9, fourth), (9, fourth), (5, fourth.upper())]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(first, None), (second, 5), (third, None), (fourth.upper(), 5)])


def test_no_rows_give_no_groups(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_mask_leaves_out_any_few_positions():
    masks = simhash.covering_masks(list(range(64)), 4)
    rng = random.Random(1)
    for _ in range(3000):
        changed = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not m & changed for m in masks)


@pytest.mark.parametrize("bucket_rows", [20, 4096])
def test_large_buckets_lose_no_link(spark, bucket_rows):
    # three clouds of fingerprints around made-up centres, so that some buckets outgrow the small limit
    rng = random.Random(5)
    prints = set()
    for centre in [rng.getrandbits(64) for _ in range(3)]:
        for _ in range(150):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))))
    prints = sorted(prints)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), 4, bucket_rows)
    got = simhash.connected_components(links, "a", "b").collect()
    want = _components(prints, signed)
    named = {signed[i]: g for i, g in want.items()}
    sizes = {g: sum(x == g for x in named.values()) for g in named.values()}
    assert {r.node: r.component for r in got} == {p: g for p, g in named.items() if sizes[g] > 1}
