"""Find secrets in texts with one automaton for all rules, and mask them.

Every rule says by a regular expression what the shortest text that holds a secret looks
like.  All of them are compiled into one deterministic automaton: subset construction over
the rules' joint nondeterministic automaton, then minimisation.  It reads the UTF-8 bytes
of a text once, whatever the number of rules, and tells where which rule has a match.  The
full expression then cuts the exact spans from the few characters around that place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import length_hint

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.tables import map_texts


@dataclass(frozen=True)
class Rule:
    """``trigger``: what each secret contains at least; ``span``: leftmost, greedy spans.

    A trigger may stop short of the whole secret, which keeps the automaton small.
    A span counts when its group ``group`` has at least ``least`` characters.  ``chars`` is the
    class of all characters that a span can have, so one outside it ends the search around a
    match; without it the whole text is searched.
    """

    kind: str
    trigger: str
    span: str
    chars: str = ""
    least: int = 1
    group: int = 0
    base: bool = False


_ASSIGN = r"""(?:{words})["']? *[:=] *["']?"""
_ANY_CASE = "|".join(
    "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in w)
    for w in ("password", "passwd", "secret", "token", "api_?key")
)

_KEY_BEGIN = "-----BEGIN [A-Z ]*PRIVATE KEY-----"
# Header lines, escaped line ends or quotes can stand in a key, so all up to its END line counts.
_KEY_TO_END = "(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
# A key without an END line goes on as long as base64 does.  Only long runs are told from words;
# a shorter last one must be padded or have a line for itself.
_LINE_END = r"(?:[\r\n]|\\+[nr])"
_GAP = rf"""(?:{_LINE_END}|[\s"'+,>#*])"""
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\+/)"
_KEY_CUT_OFF = (
    rf"(?:{_GAP}*+[A-Z][A-Za-z-]*: ?[^\s\\]++)*+(?:{_GAP}*+{_BASE64}{{16,}}+)++"
    rf"""(?:{_GAP}++[A-Za-z0-9+/]++=++|{_LINE_END}++{_GAP}*+{_BASE64}++(?=[ \t"',]*(?:{_LINE_END}|\Z)))?"""
)

RULES = (
    Rule("assign", _ASSIGN.format(words=_ANY_CASE) + "[A-Za-z0-9+/_.=-]{8}",
         _ASSIGN.format(words=_ANY_CASE) + "([A-Za-z0-9+/_.=-]+)", r"""A-Za-z0-9+/_.=:"' -""", least=8, group=1, base=True),
    Rule("access", "AKIA[A-Z0-9]{12}", "AKIA[A-Z0-9]+", "A-Z0-9", least=16, base=True),
    Rule("hex", "[0-9a-f]{32}", "[0-9a-f]+", "0-9a-f", least=32, base=True),
    # Public token formats of code hosts and chat services, and private key blocks.
    Rule("code_host", "gh[opsu]_[A-Za-z0-9]", "gh[opsu]_[A-Za-z0-9]+", "A-Za-z0-9_", least=40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]", "xox[abprs]-[A-Za-z0-9-]+", "A-Za-z0-9-", least=15),
    Rule("private_key", _KEY_BEGIN, f"{_KEY_BEGIN}(?:{_KEY_TO_END}|{_KEY_CUT_OFF})?"),
)


class _Nfa:
    """Thompson automaton over bytes; ``moves[s]`` has (set of bytes, next state)."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, parsed, start: int) -> int:
        """Append a parsed expression after ``start``; return its last state."""
        for op, arg in parsed:
            op = str(op)
            if op in ("LITERAL", "IN"):
                end = self.state()
                self.moves[start].append((_byte_set(op, arg), end))
            elif op == "SUBPATTERN":
                end = self.add(arg[3], start)
            elif op == "BRANCH":
                end = self.state()
                for way in arg[1]:
                    self.free[self.add(way, start)].append(end)
            elif op == "MAX_REPEAT":
                least, most, part = arg
                end = start
                for _ in range(least):
                    end = self.add(part, end)
                if most > 1000:
                    loop = self.state()
                    self.free[end].append(loop)
                    self.free[self.add(part, loop)].append(loop)
                    end = loop
                else:
                    last = self.state()
                    self.free[end].append(last)
                    for _ in range(most - least):
                        end = self.add(part, end)
                        self.free[end].append(last)
                    end = last
            else:
                raise ValueError(f"a trigger can't use {op}")
            start = end
        return start

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for t in self.free[todo.pop()]:
                if t not in seen:
                    seen.add(t)
                    todo.append(t)
        return frozenset(seen)


def _byte_set(op: str, arg) -> frozenset[int]:
    """Bytes of a literal or class; triggers are plain ASCII, so each is one UTF-8 byte."""
    found: set[int] = set()
    for kind, value in [(op, arg)] if op == "LITERAL" else arg:
        if str(kind) == "LITERAL":
            found.add(value)
        elif str(kind) == "RANGE":
            found.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"a trigger's class can't use {kind}")
    if max(found) > 127:
        raise ValueError("triggers must be ASCII")
    return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``step[state + class of byte]`` is the next state; states from ``hit`` on are matches.

    ``classes`` maps each byte to its class, ``width`` is the number of classes, and
    ``rules[state // width]`` has the numbers of the rules that match on arrival.
    """

    classes: bytes
    width: int
    step: list[int]
    hit: int
    rules: list[tuple[int, ...]]

    def matches(self, text: bytes) -> Iterator[tuple[int, int]]:
        """(end, rule number) of every place in ``text`` where a trigger is complete, in order."""
        step, hit, state = self.step, self.hit, 0
        rest = iter(text.translate(self.classes))
        for c in rest:
            state = step[state + c]
            if state >= hit:
                end = len(text) - length_hint(rest)
                for rule in self.rules[state // self.width]:
                    yield end, rule


def compile_rules(triggers: list[str]) -> Automaton:
    """One minimal deterministic automaton that finds every trigger anywhere in a text."""
    nfa = _Nfa()
    root = nfa.state()
    final = {nfa.add(re._parser.parse(t), root): k for k, t in enumerate(triggers)}
    sets = sorted({s for moves in nfa.moves for s, _ in moves}, key=sorted)
    kinds: dict[tuple[bool, ...], int] = {}
    classes = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
    member = {s: [c for c, has in enumerate(kinds) if has[k]] for k, s in enumerate(sets)}

    start = nfa.closure([root])
    number, table, queue = {start: 0}, [], [start]
    for states in queue:  # grows as new subsets turn up
        ahead: list[set[int]] = [{root} for _ in kinds]  # a match may begin at any byte
        for s in states:
            for over, to in nfa.moves[s]:
                for c in member[over]:
                    ahead[c].add(to)
        row = []
        for targets in ahead:
            target = nfa.closure(targets)
            if target not in number:
                number[target] = len(number)
                queue.append(target)
            row.append(number[target])
        table.append(row)
    accepts = [tuple(sorted(final[s] for s in states if s in final)) for states in queue]

    # Minimise: split groups of states until all in a group step to the same groups.
    names: dict = {}
    group = [names.setdefault(a, len(names)) for a in accepts]
    while True:
        names = {}
        finer = [names.setdefault((group[s], *(group[t] for t in row)), len(names)) for s, row in enumerate(table)]
        if len(names) == len(set(group)):
            break
        group = finer
    first = {g: s for s, g in reversed(list(enumerate(group)))}
    order = sorted(first, key=lambda g: (bool(accepts[first[g]]), g != group[0]))
    place = {g: k * len(kinds) for k, g in enumerate(order)}
    return Automaton(
        classes, len(kinds), [place[group[t]] for g in order for t in table[first[g]]],
        len(kinds) * sum(not accepts[first[g]] for g in order), [accepts[first[g]] for g in order],
    )


class Cutter:
    """Cuts the exact spans of a rule from the stretch of its characters around a match."""

    def __init__(self, rule: Rule):
        self.rule, self.span = rule, re.compile(rule.span)
        self.stretch = re.compile(f"[{rule.chars}]*" if rule.chars else r"[\s\S]*")
        self.chars = frozenset(c for c in map(chr, range(128)) if self.stretch.fullmatch(c))

    def around(self, text: str, place: int, done: int) -> tuple[int, list[tuple[int, int]]]:
        """Where the stretch around ``place`` ends, and the spans in it; all before ``done`` is cut already."""
        start = place if self.rule.chars else done
        while start > done and text[start - 1] in self.chars:
            start -= 1
        end, group = self.stretch.match(text, place).end(), self.rule.group
        found = self.span.finditer(text, start, end)
        return end, [m.span() for m in found if m.end(group) - m.start(group) >= self.rule.least]


_COMPILED: dict[tuple[Rule, ...], tuple[Automaton, list[Cutter]]] = {}


def spans(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, int]]:
    """(start, rule number, end) of every secret in ``text``, in code points and in order."""
    if rules not in _COMPILED:  # once in each Python worker
        _COMPILED[rules] = compile_rules([r.trigger for r in rules]), [Cutter(r) for r in rules]
    automaton, cutters = _COMPILED[rules]
    data, done, found = text.encode("utf-8", "surrogatepass"), [0] * len(rules), []
    read = place = 0
    for end, k in automaton.matches(data):
        # Triggers are ASCII, so no character is cut in two here.
        place += len(data[read:end].decode("utf-8", "surrogatepass"))
        read = end
        if place > done[k]:
            done[k], cut = cutters[k].around(text, place, done[k])
            found += [(a, k, b) for a, b in cut]
    return sorted(found)


def listed(found: list[tuple[int, int, int]], rules: tuple[Rule, ...]) -> str:
    return ",".join(f"{rules[k].kind}:{start}:{end}" for start, k, end in found)


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """One row per row of ``docs``: the secrets in its whole text.

    ``n_<kind>`` counts the spans of each base rule, ``spans`` lists those of all rules as
    ``kind:start:end`` in code points, and ``base_sha256`` is the digest of the same list
    for the base rules alone.  A null or empty text has no spans; a null or repeated id is
    passed on as it is.
    """
    base = {k: r.kind for k, r in enumerate(rules) if r.base}

    def work(ids: list, texts: list[str]) -> dict[str, list]:
        found = [spans(t, rules) for t in texts]
        own = [[s for s in f if s[1] in base] for f in found]
        return {
            id_col: ids,
            **{f"n_{kind}": [sum(s[1] == k for s in f) for f in own] for k, kind in base.items()},
            "base_sha256": [hashlib.sha256(listed(f, rules).encode()).hexdigest() for f in own],
            "spans": [listed(f, rules) for f in found],
        }

    counts = "".join(f"n_{kind} long, " for kind in base.values())
    return map_texts(docs, id_col, text_col, work, f"{id_col} long, {counts}base_sha256 string, spans string")


def mask(text: str, rules: tuple[Rule, ...] = RULES) -> str:
    """``text`` with each secret replaced by ``[kind]``; overlapping ones share a mark."""
    done, out = 0, []
    for start, k, end in spans(text, rules):
        if start >= done:
            out += [text[done:start], f"[{rules[k].kind}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with all its rows and columns, the secrets in its texts masked.

    Null texts stay null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [None if t is None else mask(t, rules) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.withColumn(text_col, F.col(text_col).cast("string")).mapInArrow(run, docs.schema)
