import random

from careops.llm import line_dedup
from careops.llm.line_dedup import patience_blocks, shortest_runs


def test_patience_blocks_align_equal_lines():
    assert patience_blocks([1, 2, 3, 4], [9, 2, 3, 8, 4]) == [(1, 3), (4, 5)]
    assert patience_blocks([1, 1, 1], [1, 1, 1]) == [(0, 3)]
    assert patience_blocks([1, 2], [3, 4]) == patience_blocks([], [1]) == []
    rng = random.Random(0)
    for _ in range(300):
        a, b = ([rng.randrange(8) for _ in range(rng.randrange(12))] for _ in range(2))
        blocks = patience_blocks(a, b)
        assert all(x[1] < y[0] for x, y in zip(blocks, blocks[1:]))
        place = 0  # the aligned lines are a common subsequence
        for line in (line for start, end in blocks for line in b[start:end]):
            place = a.index(line, place) + 1


def test_passages_go_from_later_documents(spark):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = [line("p", 30), line("q", 5), line("r", 25)]
    heading = "a heading that many documents have"
    rows = {
        1: [heading, line("a", 40), *passage, line("b", 9)],
        2: [heading, line("c", 40), *passage],
        3: [*passage, line("d", 3)],
        4: [heading, line("e", 60)],
        5: [heading, line("c", 40), line("f", 8)],
        6: [heading, line("e", 60)],
        7: [""],
        9: [" " + line("p", 30) + " ", line("x", 2)],
    }
    df = spark.createDataFrame([(i, "\n".join(t), "s") for i, t in rows.items()] + [(8, None, "s"), (None, "\n".join(passage), "s")], "doc_id long, text string, line string")
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(df).collect()}
    assert got[1].text.split("\n") == rows[1] and got[4].text.split("\n") == rows[4]
    assert got[2].text.split("\n") == [heading, line("c", 40)] and got[2].removed_lines == 3
    assert got[3].text == line("d", 3)
    assert got[5].text == line("f", 8)
    assert got[6].text == "" and got[7].text == "" and got[8].text is None
    assert got[9].text == line("x", 2)
    assert got[None].text == "\n".join(passage) and got[1].line == "s"
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


def test_shortest_runs_cover_every_longer_one():
    rng = random.Random(1)
    for _ in range(300):
        words = [rng.choice((0, 0, 1, 3, 9, 30)) for _ in range(rng.randrange(14))]
        runs = shortest_runs(words, 10)
        assert len(set(runs)) == len(runs) <= 2 * len(words) and all(sum(words[a:b]) >= 10 for a, b in runs)
        for start in range(len(words)):
            for end in range(start + 1, len(words) + 1):
                within = {k for a, b in runs if start <= a and b <= end for k in range(a, b)}
                assert within == (set(range(start, end)) if sum(words[start:end]) >= 10 else set())


def test_passage_whose_lines_come_from_different_documents(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(10)) for name in "abc")
    texts = [a, b, c, f"{a}\n{b}\n\n{c}\n", f"{a}\n{b}\n\n{c}\n", f"new\n{a}\n{b}\n\n{c}\nend", f"{a}\n{c}\n{b}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = [r.text for r in line_dedup.drop_repeated_lines(df).orderBy("doc_id").collect()]
    assert left == [*texts[:4], "", "new\nend", texts[6]]


def test_repeated_and_reordered_passages(spark):
    p, q, r = (" ".join(f"{name}{i}" for i in range(30)) for name in "pqr")
    texts = [f"u\n{p}\nv\n{p}\nw", f"{p}\ny", f"{q}\nx\n{r}", f"{r}\nz\n{q}", f"{p}\n1\n{q}\n2\n{p}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = [r.text for r in line_dedup.drop_repeated_lines(df).orderBy("doc_id").collect()]
    assert left == [texts[0], "y", texts[2], "z", "1\n2"]


def test_passage_with_insertions_whose_lines_were_seen_singly(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(10)) for name in "abc")
    parted, whole = f"{a}\nnew\n{b}\nother\n{c}", f"{a}\n{b}\n{c}"
    for texts in ([parted, whole], [a, b, c, parted, whole]):
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        left = [r.text for r in line_dedup.drop_repeated_lines(df).orderBy("doc_id").collect()]
        assert left == [*texts[:-1], ""]
