"""A weighted finite-state grammar for detecting abusive clauses.

Each word in a clause is encoded as a bitmask of tags, and the clause is terminated by ``END``. Five small transducers
forward these symbols, and each adds a weighted tag to the end symbol when it detects its feature: an insult, a threat,
a target, negation or reported speech. They are composed into a single transducer. Weights are log-odds summed
along a path, so "you are an idiot" scores high while "she is no idiot" and "he called me an idiot" do not.
"""

import re
from collections.abc import Callable, Hashable, Iterable, Mapping
from dataclasses import dataclass
from enum import IntFlag
from functools import reduce
from typing import NamedTuple, Self


class Tag(IntFlag):
    """Bit flags for word categories or, on the end symbol, clause-level features."""

    INSULT = 1
    THREAT = 2
    TARGET = 4
    NEGATION = 8
    REPORT = 16
    END = 32


OFFENSIVE_TAGS = Tag.INSULT | Tag.THREAT

# For a clause with an offensive word, the toxicity log-odds are this bias plus the weight of each detected feature.
CLAUSE_BIAS = -6.0
PRIOR_WEIGHTS = {
    Tag.INSULT: 6.5,
    Tag.THREAT: 1.5,
    Tag.TARGET: 5.5,
    Tag.NEGATION: -8.0,
    Tag.REPORT: -7.5,
}

CLAUSE_BREAK = re.compile(r"[.!?;\n]+")
LETTERS = re.compile(r"[^\W\d_]+")

# Cue words in English, German, French and Spanish, one language per line. Words are split at apostrophes.
CUE_WORDS = {
    Tag.INSULT: """
        asshole bastard dumbass idiot imbecile jerk
        arschloch dummkopf vollidiot
        abruti connard imbécile
        gilipollas idiota imbécil
        """,
    Tag.THREAT: """
        hurt kill murder shoot strangle
        erschießen töten umbringen
        buter frapper tuer
        golpear matar mataré
        """,
    Tag.TARGET: """
        he her him she them they you your yourself
        dich dir du euch ihr
        te toi tu vous
        eres tú usted vosotros
        """,
    Tag.NEGATION: """
        aren didn doesn don isn never no nobody not wasn won wouldn
        kein keine nicht nie niemals
        jamais ne pas
        jamás nunca
        """,
    Tag.REPORT: """
        called claimed quoted reported said says told wrote
        behauptete nannte sagte schrieb
        dit déclaré traité écrit
        dice dijo escribió llamó
        """,
}

# Number of subsequent words that a negation applies to.
_NEGATION_SCOPE = 4


class Arc(NamedTuple):
    """A transducer transition: the next state, output symbol and weight."""

    state: Hashable
    output: int
    weight: float = 0.0


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer, stored as a transition table keyed by state and input symbol."""

    start: Hashable
    arcs: Mapping[tuple[Hashable, int], Arc]

    @classmethod
    def of(cls, start: Hashable, step: Callable[..., Arc]) -> Self:
        """Build a transducer by evaluating ``step(state, symbol)`` for all reachable states."""
        arcs, pending_states = {}, [start]
        while pending_states:
            state = pending_states.pop()
            if (state, 0) not in arcs:
                outgoing_arcs = {
                    (state, symbol): step(state, symbol)
                    for symbol in range(2 * Tag.END)
                }
                arcs |= outgoing_arcs
                pending_states += {arc.state for arc in outgoing_arcs.values()}
        return cls(start, arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into ``other`` and sums their weights."""

        def step(states: tuple[Hashable, Hashable], symbol: int) -> Arc:
            first_arc = self.arcs[states[0], symbol]
            second_arc = other.arcs[states[1], first_arc.output]
            return Arc(
                (first_arc.state, second_arc.state),
                second_arc.output,
                first_arc.weight + second_arc.weight,
            )

        return Transducer.of((self.start, other.start), step)

    def read_clause(self, symbols: Iterable[int]) -> tuple[int, float]:
        """Run the transducer over a clause and return the clause-level tags and total path weight."""
        state, output, total_weight = self.start, 0, 0.0
        for symbol in (*symbols, Tag.END):
            state, output, weight = self.arcs[state, symbol]
            total_weight += weight
        return output - Tag.END, total_weight


def clause_grammar(weights: Mapping[Tag, float] = PRIOR_WEIGHTS) -> Transducer:
    """Compose the five feature transducers into one. Each resets to its start state after ``END``."""

    def build_end_arc(
        start: Hashable, end_symbol: int, tag: Tag, is_detected: object
    ) -> Arc:
        return (
            Arc(start, end_symbol | tag, weights[tag])
            if is_detected
            else Arc(start, end_symbol)
        )

    def build_offence_detector(tag: Tag) -> Transducer:
        def step(seen: bool, symbol: int) -> Arc:
            return (
                build_end_arc(False, symbol, tag, seen)
                if symbol & Tag.END
                else Arc(seen or bool(symbol & tag), symbol)
            )

        return Transducer.of(False, step)

    def detect_target(seen: bool, symbol: int) -> Arc:
        if symbol & Tag.END:
            return build_end_arc(
                False, symbol, Tag.TARGET, seen and symbol & OFFENSIVE_TAGS
            )
        return Arc(seen or bool(symbol & Tag.TARGET), symbol)

    def detect_negation(scope: int | str, symbol: int) -> Arc:
        """Count down the remaining negation scope until an offensive word occurs outside it."""
        if symbol & Tag.END:
            return build_end_arc(
                0, symbol, Tag.NEGATION, scope != "asserted" and symbol & OFFENSIVE_TAGS
            )
        if scope == "asserted" or (symbol & OFFENSIVE_TAGS and scope == 0):
            return Arc("asserted", symbol)
        return Arc(
            _NEGATION_SCOPE if symbol & Tag.NEGATION else max(scope - 1, 0), symbol
        )

    def detect_reported_speech(state: str, symbol: int) -> Arc:
        """Tag a clause as reported speech if a reporting verb precedes its first offensive word."""
        if symbol & Tag.END:
            return build_end_arc(
                "open",
                symbol,
                Tag.REPORT,
                state == "reporting" and symbol & OFFENSIVE_TAGS,
            )
        if state == "open" and symbol & (OFFENSIVE_TAGS | Tag.REPORT):
            return Arc("own" if symbol & OFFENSIVE_TAGS else "reporting", symbol)
        return Arc(state, symbol)

    transducers = [
        build_offence_detector(Tag.INSULT),
        build_offence_detector(Tag.THREAT),
        Transducer.of(False, detect_target),
        Transducer.of(0, detect_negation),
        Transducer.of("open", detect_reported_speech),
    ]
    return reduce(Transducer.compose, transducers)
