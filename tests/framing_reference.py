"""A plain sequential framer, the brute-force reference for the Spark framing tests."""

import re

# White space as Unicode defines it (the same set Java's Unicode \s uses).
WS = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
HEADER = re.compile(rf"--- START EVENT{WS}+([0-9]+){WS}+---")
MAX_ID = 2**63 - 1


def _id(digits):
    if digits is None:
        return None
    v = int(digits)
    return v if v <= MAX_ID else None


def frame(rows, reject_bad_inside=False):
    """rows: iterable of (source, block, seq, line). Returns (records, rejects).

    With ``reject_bad_inside`` a record that contains a malformed START line is
    rejected as bad_header instead of emitted.
    """
    by_source = {}
    for src, block, seq, line in rows:
        by_source.setdefault(src, []).append((block, seq, line))
    records, rejects = [], []
    for src, lines in by_source.items():
        lines.sort(key=lambda r: (r[0], r[1]))
        cur = None
        for block, seq, line in lines:
            t = line[:-1] if line.endswith("\r") else line
            if t.startswith("--- START EVENT"):
                m = HEADER.match(t)
                if m:
                    if cur is not None:
                        rejects.append((src, cur["b"], cur["s"], _id(cur["d"]), "truncated"))
                    cur = {"b": block, "s": seq, "d": m.group(1), "lines": [t], "bad": False}
                else:
                    rejects.append((src, block, seq, None, "bad_header"))
                    if cur is not None:
                        cur["bad"] = True
                continue
            if t.startswith("--- END EVENT") and cur is not None:
                cur["lines"].append(t)
                text = "".join(x + "\n" for x in cur["lines"])
                if reject_bad_inside and cur["bad"]:
                    rejects.append((src, cur["b"], cur["s"], _id(cur["d"]), "bad_header"))
                else:
                    records.append((src, cur["b"], cur["s"], _id(cur["d"]), text))
                cur = None
                continue
            if cur is not None:
                cur["lines"].append(t)
                if len(cur["lines"]) > 50:
                    rejects.append((src, cur["b"], cur["s"], _id(cur["d"]), "too_many_lines"))
                    cur = None
        if cur is not None:
            rejects.append((src, cur["b"], cur["s"], _id(cur["d"]), "truncated"))
    return records, rejects
