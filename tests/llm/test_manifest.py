"""Merkle proofs against a plain tree built in Python."""

from hashlib import sha256

from pyspark.sql import functions as F

from wattline.llm import manifest

SCHEMA = "doc_id long, source string, text string, place int, leaf string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    found = []
    for nodes in levels[:-1]:
        start = at - at % 16
        found.append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 16])))
        at //= 16
    return found


def plain_proofs(rows: list[tuple], receive) -> list[tuple]:
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, source, text: digest("".join(map(value, (i, source, text))))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(((r[0] is not None, r[0] or 0, leaf(*r[:3])), r) for r in rows if r[1] == s) for s in sources}
    trees = {s: plain_tree([key[2] for key, _ in members[s]]) for s in sources}
    top, result = plain_tree([trees[s][-1][0] for s in sources]), []
    root = top[-1][0]
    for number, s in enumerate(sources):
        for at, (key, (i, _, text, *_)) in enumerate(members[s]):
            path = siblings(trees[s], at) + siblings(top, number)
            node = leaf(i, s, receive(text))
            for before, after in path:
                node = digest(before + node + after)
            result.append((i, key[2], trees[s][-1][0], root, digest("".join(a + b for a, b in path)), node, node == root))
    return result


def test_proofs_equal_a_plain_tree(spark):
    """Sources of one row, of a few, and of more than a block holds; names that sort by bytes."""
    rows = [(i, "large", f"text {i}", 1, "x") for i in range(4200)] + [(i, f"s{i % 19}", f"Text {i}", 1, "x") for i in range(5000, 5300)]
    rows += [(1, None, "a", 1, "x"), (2, "", "B", 1, "x"), (3, "é", None, 1, "x"), (None, "Z", "", 1, "x"), (7, "Z", "same", 1, "x"), (7, "Z", "same", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest.prove_rows(docs, ["doc_id", "source", "text"], {"text": F.lower("text")}).collect()
    order = lambda x: (x[0] is not None, x)
    want = plain_proofs(rows, lambda text: text and text.lower())
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
    assert {r.doc_id for r in got if not r.verified} == {2, *range(5000, 5300)}


def test_one_row_is_its_own_root_and_none_gives_none(spark):
    docs = spark.createDataFrame([(1, "a", "x", 1, "x")], SCHEMA)
    row = manifest.prove_rows(docs, ["doc_id", "text"]).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("1:11:x") and row.verified and row.proof_sha256 == digest("")
    assert manifest.prove_rows(docs.limit(0), ["doc_id"]).count() == 0
