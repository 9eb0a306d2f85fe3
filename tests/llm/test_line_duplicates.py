from pathlib import Path

from texts import ODD, prose

from ratesignals.llm.line_duplicates import repeated_lines, without_repeated_lines


def near(a, b):
    """Word edit distance of at most one, by dynamic programming."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1] <= 1


def brute_force(rows, least=8):
    seen, gone = [], {}
    for i, text in sorted(r for r in rows if r[0] is not None and r[1]):
        for place, line in enumerate(text.split("\n")):
            words = line.split()
            if len(words) >= least:
                if any(near(words, other) for other in seen):
                    gone.setdefault(i, set()).add(place)
                seen.append(words)
    return gone


def test_removed_lines_equal_brute_force(documents):
    lines = [prose(k, 8 + k % 9) for k in range(40)]
    rows = []
    for k in range(60):
        words = lines[k % 40].split()
        at = k * 7 % len(words)
        changed = [words[:at] + ["other"] + words[at + 1:], words[:at] + words[at + 1:], words[:at] + ["more"] + words[at:],
                   words[:at] + ["two", "changes"] + words[at + 1:], words][k % 5]
        rows.append((k, "\n".join([prose(500 + k, 12), " ".join(changed), "short line", lines[(k * 3) % 40]])))
    found = {r["doc_id"]: set(r["places"]) for r in repeated_lines(documents(rows)).collect()}
    assert found == brute_force(rows)


def test_other_lines_and_columns_stay(documents):
    line = prose(1, 12)
    rows = [(1, f"first\n{line}\n\nlast "), (2, f"{line}\nshort\n{prose(2, 9)}"), (3, line)]
    result = {r["doc_id"]: r for r in without_repeated_lines(documents(rows)).collect()}
    assert result[1]["text"] == rows[0][1] and result[1]["lines_removed"] == 0
    assert result[2]["text"] == f"short\n{prose(2, 9)}" and result[2]["n_chars"] == len(result[2]["text"])
    assert result[3]["text"] == "" and result[3]["source"] == "site0"


def test_long_passages_inside_other_lines_are_cut(documents):
    long, passage = prose(1, 150).split(), prose(2, 120)
    changed = [*long[:40], "other", *long[41:110], "more", *long[111:]]
    rows = [(1, " ".join(long)), (2, " ".join(changed)), (3, f"{prose(3, 30)} {passage} {prose(4, 30)}"),
            (4, f"{prose(5, 30)} {passage} {prose(6, 30)}\nlast"), (5, prose(7, 200))]
    result = {r["doc_id"]: r["text"] for r in without_repeated_lines(documents(rows)).collect()}
    assert all(result[k] == dict(rows)[k] for k in (1, 3, 5))
    assert len(result[2].split()) < 50
    assert result[4].startswith(prose(5, 30)) and result[4].endswith(f"{prose(6, 30)}\nlast") and len(result[4].split()) < 61 + 50


def test_odd_rows_and_empty_table(documents):
    result = without_repeated_lines(documents(ODD)).collect()
    assert len(result) == len(ODD)
    assert [r["text"] for r in result if r["doc_id"] in (None, 9001)].count(None) == 1
    assert without_repeated_lines(documents([])).count() == 0


def test_rows_that_share_an_id_keep_their_own_text(documents):
    rows = [(1, prose(1, 12)), (2, f"{prose(1, 12)}\n{prose(2, 12)}"), (2, prose(3, 12)), (2, f"{prose(4, 12)}\n{prose(5, 12)}")]
    result = sorted(r["text"] for r in without_repeated_lines(documents(rows)).collect())
    assert result == sorted([prose(1, 12), prose(2, 12), prose(3, 12), rows[3][1]])


def test_clashing_columns_stay(documents):
    table = documents([(1, prose(1, 12)), (2, prose(1, 12))])
    names = ["places", "row", "key", "rest", "h1", "line", "lines_removed"]
    for name in names:
        table = table.selectExpr("*", f"7 as {name}")
    result = without_repeated_lines(table).collect()
    assert all(r[name] == 7 for r in result for name in names[:-1]) and sorted(r["lines_removed"] for r in result) == [0, 1]


def test_texts_without_repeats_leave_little_on_disk(spark, documents):
    rows = [(k, prose(k, 400)) for k in range(500)]
    folder = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    assert without_repeated_lines(documents(rows)).where("lines_removed > 0").count() == 0
    written = sum(p.stat().st_size for p in set(folder.rglob("*.parquet")) - before if p.is_file())
    assert written < sum(len(text) for _, text in rows) / 2


def test_white_space_around_cut_passages_stays(documents):
    passage = prose(2, 120)
    rows = [(1, passage), (2, f"  {prose(5, 30)}\t{passage}  {prose(6, 30)} \n\tlast ")]
    text = {r["doc_id"]: r["text"] for r in without_repeated_lines(documents(rows)).collect()}[2]
    assert text.startswith(f"  {prose(5, 30)}\t") and text.endswith(f"  {prose(6, 30)} \n\tlast ") and len(text.split()) < 61 + 50


def test_a_document_that_is_there_twice_is_cut_once(documents):
    passage, line = prose(2, 120), prose(8, 12)
    once = [(1, f"{passage}\n{line}"), (2, f"{prose(5, 30)} {passage} {prose(6, 30)}\n{line}\nlast")]
    text = {r["doc_id"]: r for r in without_repeated_lines(documents(once)).collect()}
    twice = without_repeated_lines(documents(once + once)).collect()
    assert len(twice) == 4 and all(r == text[r["doc_id"]] for r in twice) and text[2]["lines_removed"] == 1
