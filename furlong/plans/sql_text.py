"""DuckDB spellings of the parsing rules, used to write reference SQL for the jobs.

The reference SQL restates each job's rule in another engine, so a test can run
both over the same tables and compare. DuckDB's regular expressions are RE2:
leftmost match, earlier alternative first, like Java's.
"""

from __future__ import annotations

PLAIN = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def num(x: str) -> str:
    pattern = q(r"^\s*(" + PLAIN + r")\s*$")
    return (f"CASE WHEN regexp_matches({x}, {pattern}) "
            f"THEN CAST(regexp_extract({x}, {pattern}, 1) AS DOUBLE) END")


def leading_int(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '^([0-9]+)', 1), '') AS INTEGER)"


def token(x: str, patterns: list[str]) -> str:
    pattern = q("(" + "|".join(patterns) + ")")
    text = f"lower({x})"
    return (f"COALESCE(upper(regexp_replace(CASE WHEN regexp_matches({text}, {pattern}) "
            f"THEN regexp_extract({text}, {pattern}, 1) END, '\\s+', '', 'g')), 'OPEN')")


def prize(x: str) -> str:
    s = f"replace(replace({x}, '$', ''), ',', '')"
    return f"CASE WHEN regexp_matches({s}, {q('^' + PLAIN + '$')}) THEN CAST({s} AS DOUBLE) END"


_TIME = r"([0-9]+):([0-9]+\.[0-9]+)"
_SECTIONAL = _TIME + r"\s+at\s+([0-9]+)m"


def time_seconds(x: str, sectional: bool = False) -> str:
    p = q(_SECTIONAL if sectional else _TIME)
    return (f"CASE WHEN regexp_matches({x}, {p}) THEN "
            f"CAST(regexp_extract({x}, {p}, 1) AS DOUBLE) * 60 + "
            f"CAST(regexp_extract({x}, {p}, 2) AS DOUBLE) END")


def sectional_distance(x: str) -> str:
    p = q(_SECTIONAL)
    return f"CASE WHEN regexp_matches({x}, {p}) THEN CAST(regexp_extract({x}, {p}, 3) AS BIGINT) END"


# ---------------------------------------------------------------- runners

def saddle_number(x: str) -> str:
    t = f"regexp_replace(lower({trim_ws(x)}), 'e$', '')"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS INTEGER) END"


def is_emergency(x: str) -> str:
    return f"COALESCE(ends_with({x}, 'e'), false)"


_WEIGHT = q(r"\(([0-9]+(?:\.[0-9]+)?)kg(?: cd ([0-9]+(?:\.[0-9]+)?)kg)?\)")


def original_weight(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_WEIGHT}) "
            f"THEN CAST(regexp_extract({x}, {_WEIGHT}, 1) AS DOUBLE) END")


def adjusted_weight(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_WEIGHT}) THEN CAST(COALESCE("
            f"NULLIF(regexp_extract({x}, {_WEIGHT}, 2), ''), "
            f"regexp_extract({x}, {_WEIGHT}, 1)) AS DOUBLE) END")


def margin_lengths(margin: str, finish_position: str) -> str:
    return (f"CASE WHEN {leading_int(finish_position)} = 1 THEN 0.0 "
            f"ELSE {num(f'regexp_replace({margin}, {q("L+$")}, {q("")})')} END")


def best_win(x: str) -> str:
    return num(f"trim({x}, '$')")


FLAG_LETTERS = ["t", "d", "s", "h", "n", "b", "o"]


def form_flags(x: str) -> list[str]:
    s = (f"regexp_replace(CASE WHEN {x} IS NULL OR {x} = 'None' THEN '' ELSE {x} END, "
         f"'\\s+', '', 'g')")
    singles = f"lower(regexp_replace({s}, '(?i)\\(HT\\)', '', 'g'))"
    out = [f"CAST(contains({singles}, '{c}') AS TINYINT) AS has_{c}" for c in FLAG_LETTERS]
    out += [
        f"CAST(regexp_matches({s}, '(?i)\\(HT\\)|\\bHT\\b') AS TINYINT) AS has_HT",
        f"CAST(regexp_matches({s}, '(?i)\\(G\\)') AS TINYINT) AS has_G",
        f"CAST(regexp_matches({s}, '(?i)D/A') AS TINYINT) AS has_DA",
    ]
    return out


_RECORD = q(r"^\s*([0-9]+)\s*:\s*([0-9]+)\s*-\s*([0-9]+)\s*-\s*([0-9]+)\s*$")
RECORD_PARTS = ["starts", "wins", "seconds", "thirds"]


def record_part(x: str, part: str) -> str:
    t = trim_ws(x)
    g = RECORD_PARTS.index(part) + 1
    return (f"CAST(COALESCE(CASE WHEN regexp_matches({t}, {_RECORD}) THEN "
            f"TRY_CAST(regexp_extract({t}, {_RECORD}, {g}) AS SMALLINT) END, 0) AS SMALLINT)")


def last10(x: str) -> list[str]:
    kept = f"regexp_replace(upper(COALESCE({x}, '')), '[^0-9XFL]', '', 'g')"
    runs = (f"list_transform(regexp_extract_all({kept}, '[0-9FL]'), lambda c: "
            f"CASE WHEN c = '0' THEN 10 WHEN c IN ('F', 'L') THEN 11 ELSE CAST(c AS INTEGER) END)")
    n = f"len({runs})"
    return [
        f"CASE WHEN {n} > 0 THEN CAST(list_sum(list_transform({runs}, lambda v, i: v * i)) "
        f"AS DOUBLE) / ({n} * ({n} + 1) / 2) ELSE 0.0 END AS last10_wavg_pos",
        f"CAST(CASE WHEN {n} > 0 THEN {runs}[-1] ELSE 0 END AS SMALLINT) AS last10_last_pos",
        f"CAST(CASE WHEN {n} > 0 THEN list_min({runs}) ELSE 0 END AS SMALLINT) AS last10_best_pos",
        f"CAST(len(list_filter({runs}, lambda v: v <= 5)) AS SMALLINT) AS last10_top5",
        f"CAST(length(regexp_extract({kept}, '[^X]*$')) AS SMALLINT) AS last10_runs_since_spell",
    ]


_MONEY = q(r"^\$?\s*([0-9]+(?:\.[0-9]+)?)\s*([KM]?)\s*$")


def money(x: str) -> str:
    t = f"upper(replace({trim_ws(x)}, ',', ''))"
    return (f"CASE WHEN regexp_matches({t}, {_MONEY}) THEN "
            f"CAST(regexp_extract({t}, {_MONEY}, 1) AS DOUBLE) * CASE regexp_extract({t}, {_MONEY}, 2) "
            f"WHEN 'K' THEN 1000.0 WHEN 'M' THEN 1000000.0 ELSE 1.0 END END")


def fraction(x: str) -> str:
    t = f"replace({trim_ws(x)}, '%', '')"
    return (f"CASE WHEN {x} IS NULL OR {t} IN ('', '-', '–', '—', 'None') THEN 0.0 "
            f"ELSE {num(t)} / 100.0 END")


def blank(x: str) -> str:
    return f"NULLIF({x}, '')"


def iso_date(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")
