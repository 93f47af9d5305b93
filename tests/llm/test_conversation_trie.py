"""The trie of openings against one built turn by turn; the conversations are made up."""

import hashlib
import random

from patronage.llm.conversation_trie import end_digests, opening_tree

SCHEMA = "conv_id long, turn long, role string, text string, opening string, depth string"


def by_hand(said):
    """Node -> expected row, with ``said`` mapping each conversation to its turns in order."""
    members = {}
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {node: [x for x in members if len(x) == len(node) + 1 and x[: len(node)] == node] for node in members}

    def below(node):
        return [node] + [x for child in children[node] for x in below(child)]

    out = {}
    for node, ids in members.items():
        subtree = below(node)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in subtree if x)
        ends = ",".join(str(c) for c in sorted(ids) if len(said[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        leaves = sum(not children[x] for x in subtree)
        out[min(ids), len(node)] = (above, len(ids), len(children[node]), leaves, saved, ends)
    return out


def trie_rows(nodes, lists):
    digests = {r.opening: r.ends_sha256 for r in end_digests(lists).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    return {
        (r.conversation, r.depth): (
            r.parent_conversation, r.n_conversations, r.n_children, r.n_leaves, r.saved_tokens, digests.get(r.opening, empty)
        )
        for r in nodes.collect()
    }


def test_equals_trie_by_hand(spark):
    rng = random.Random(5)
    said = {}
    for c in [*range(60), 5000, 9000, 20000]:
        said[c] = [(rng.choice(["user", ""]), rng.choice(["a b", "", "a  b\tc"])) for _ in range(rng.randrange(5))]
    said[70] = [("user", f"turn {k % 3}") for k in range(300)]
    said[71] = said[70][:250] + [("user", "x")]
    rows = [(c, k or None, r or None, x or None, "x", "y") for c, turns in said.items() for k, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in said] + [(3,), (None,)], "conv_id long")
    got = trie_rows(*opening_tree(spark.createDataFrame(rows + [(None, 1, "user", "x", "", "")], SCHEMA).repartition(5), ids))
    want = {k: (*v[:-1], hashlib.sha256(v[-1].encode()).hexdigest()) for k, v in by_hand(said).items()}
    assert got == want


def test_no_conversations(spark):
    nodes, lists = opening_tree(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and end_digests(lists).count() == 0
