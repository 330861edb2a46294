"""Standard-quoting CSV parse checked against a character-by-character parser."""

import os

import pytest

from wordmill.operators.csv_multiline import parse_csv_multiline
from tests.oracle import duck


def brute_force_parse(shard, lines):
    """Brute-force standard-quoting parser over one shard's lines (line_no order)."""
    text = "\n".join(line for _, line in lines)
    starts, off = [], 0
    for no, line in lines:
        starts.append((off, no))
        off += len(line) + 1
    def line_of(pos):
        lo = [s for s in starts if s[0] <= pos]
        return lo[-1][1]
    out, pos, n = [], 0, len(text)
    while pos < n or (pos == n and text.endswith("\n") and False):
        eol = text.find("\n", pos)
        eol = n if eol < 0 else eol
        if all(ord(c) <= 32 for c in text[pos:eol]):
            pos = eol + 1
            continue
        first_line = line_of(pos)
        fields, malformed = [], False
        while True:
            if pos < n and text[pos] == '"':
                j, buf, done = pos + 1, [], False
                while True:
                    if j >= n:
                        fields.append("".join(buf)); pos = n; done = True; break
                    c = text[j]
                    if c == '"':
                        if j + 1 < n and text[j + 1] == '"':
                            buf.append('"'); j += 2; continue
                        j += 1
                        if j >= n or text[j] in ",\n":
                            fields.append("".join(buf)); pos = j
                        else:
                            malformed = True
                            k = j
                            while k < n and text[k] not in ",\n":
                                k += 1
                            fields.append(text[pos:k]); pos = k
                        break
                    buf.append(c); j += 1
                if done:
                    break
            else:
                k = pos
                while k < n and text[k] not in ",\n":
                    k += 1
                fields.append(text[pos:k] or None); pos = k
            if pos >= n:
                break
            if text[pos] == ",":
                pos += 1
                if pos >= n:
                    fields.append(None); break
                continue
            pos += 1
            break
        doc = fields[0]
        txt = None if malformed or len(fields) < 2 else fields[1]
        out.append((shard, first_line, doc, txt))
    return out


def brute_force(rows):
    shards = {}
    for shard, no, line in rows:
        shards.setdefault(shard, []).append((no, line))
    out = []
    for shard, lines in shards.items():
        out.extend(brute_force_parse(shard, sorted(lines)))
    return sorted(out, key=repr)


# Lines made up for the test: multi-line quoted text, doubled quotes, a blank
# line inside and outside quotes, malformed closing quotes and an unclosed quote.
EDGE_LINES = [
    'd1,"first half', 'second half, still text"', 'd2,plain', '', 'd3,"say ""hi"", ok"',
    'd4,"with', '', 'blank inside"', 'd5,"bad"x,y', 'd6,a,"bad"z', '"q7",t7', 'd8,""', 'd9,',
    'd10,a"b,c', '   ', 'd11,"never closed', 'tail line', 'more, text',
]


def test_edge_rows_match_brute_force(spark):
    rows = [("s1", i + 1, line) for i, line in enumerate(EDGE_LINES)]
    rows += [("s2", 10 * (i + 1), line) for i, line in enumerate(EDGE_LINES[:9])]
    df = spark.createDataFrame(rows, "shard STRING, line_no BIGINT, line STRING")
    for chunk in (2, 3, 100000):
        got = sorted((tuple(r) for r in parse_csv_multiline(df, chunk_lines=chunk).collect()), key=repr)
        assert got == brute_force(rows), chunk


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables_match_brute_force(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    rows = duck(d).sql("SELECT shard, line_no, line FROM csv_lines").fetchall()
    df = spark.read.parquet(os.path.join(d, "csv_lines.parquet")).select("shard", "line_no", "line")
    for chunk in (7, 100000):
        got = sorted((tuple(r) for r in parse_csv_multiline(df, chunk_lines=chunk).collect()), key=repr)
        assert got == brute_force(rows)
