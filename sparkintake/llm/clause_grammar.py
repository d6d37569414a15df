"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers process a clause word by word. The first three only annotate: they flag reported speech, negated
words, and the end of a clause that targets a person. The last two emit weighted *events* for the annotated insults and
threats. They are composed into one deterministic transition table, which distinguishes "you are an idiot", "you are not
an idiot", "she said you are an idiot" and "kill the process" in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, PAUSE, CONTRAST, END = KINDS = range(9)

# Seed lexicon of English words and punctuation, by word kind. Insults in any language are also learned from labels.
SEED_WORDS = {
    INSULT: """
        asshole bastard bitch clown coward cretin disgusting dumb dumbass fool freak idiot idiotic idiots imbecile jerk
        loser losers moron morons pathetic scum scumbag stupid trash ugly vermin worthless
    """,
    THREAT: "choke destroy hurt kill murder punch shoot slaughter stab strangle torture",
    TARGET: "you your yours yourself yourselves you're you'll you've him himself her herself them themselves",
    NEGATION: """
        not no never nobody neither nor cannot ain't aren't can't didn't doesn't don't isn't wasn't won't wouldn't
    """,
    REPORT: "according alleged called claimed claims quote quoted reported said says shouted told wrote yelled",
    PAUSE: ", :",
    CONTRAST: "but however yet",
    END: ". ! ? ;",
}

NEGATION_SCOPE_WORDS = 4

# Each event's contribution to the log-odds of toxicity, before training on labels.
PRIOR_WEIGHTS = {
    "insult": 1.5,
    "further_insult": 1.5,
    "aimed_insult": 3.0,
    "threat": 0.0,
    "further_threat": 0.0,
    "aimed_threat": 5.0,
    "negated": 0.0,
    "reported": 0.3,
}
PRIOR_BIAS = -3.5
EVENTS = tuple(PRIOR_WEIGHTS)


class Word(NamedTuple):
    kind: int
    is_reported: bool = False
    is_negated: bool = False
    is_aimed: bool = False


Step = tuple[Hashable, Word, tuple[str, ...]]


@dataclass(frozen=True)
class Transducer:
    """A finite-state transducer. ``step`` maps a state and input word to the next state, output word and events."""

    start: Hashable
    step: Callable[[Hashable, Word], Step]

    def then(self, second: Transducer) -> Transducer:
        """Compose two transducers, feeding the output of this one into ``second``."""

        def step(states: tuple, word: Word) -> Step:
            first_state, word, first_events = self.step(states[0], word)
            second_state, word, second_events = second.step(states[1], word)
            return (first_state, second_state), word, first_events + second_events

        return Transducer((self.start, second.start), step)


def _reported_speech_step(is_reporting: bool, word: Word) -> Step:
    """Flag words after a reporting verb as reported speech, until a contrast word or the end of the clause."""
    next_state = (
        word.kind == REPORT or is_reporting and word.kind not in (CONTRAST, END)
    )
    return next_state, word._replace(is_reported=is_reporting), ()


def _negation_step(words_left: int, word: Word) -> Step:
    """Flag the next few words after a negation as negated, until a pause, contrast word or the end of the clause."""
    scope = {NEGATION: NEGATION_SCOPE_WORDS, PAUSE: 0, CONTRAST: 0, END: 0}.get(
        word.kind, max(0, words_left - 1)
    )
    return scope, word._replace(is_negated=words_left > 0), ()


def _target_step(has_target: bool, word: Word) -> Step:
    """Flag the end of the clause if the clause refers to a person, either before or after the abusive word."""
    return (
        word.kind == TARGET or has_target and word.kind != END,
        word._replace(is_aimed=has_target),
        (),
    )


def _build_abuse_transducer(kind: int, event_name: str) -> Transducer:
    """Build a transducer that matches non-negated, non-reported words of ``kind`` and detects targeted use of them."""

    def step(is_matched: bool, word: Word) -> Step:
        if word.kind == END:
            return (
                False,
                word,
                (f"aimed_{event_name}",) if is_matched and word.is_aimed else (),
            )
        if word.kind != kind:
            return is_matched, word, ()
        if word.is_negated or word.is_reported:
            return is_matched, word, ("negated" if word.is_negated else "reported",)
        return True, word, (f"further_{event_name}" if is_matched else event_name,)

    return Transducer(False, step)


class ClauseGrammar:
    """The composed transducer, compiled to a transition table over its reachable states."""

    def __init__(self):
        taggers = (
            Transducer(False, _reported_speech_step),
            Transducer(0, _negation_step),
            Transducer(False, _target_step),
        )
        grammar = reduce(
            Transducer.then,
            (
                *taggers,
                _build_abuse_transducer(INSULT, "insult"),
                _build_abuse_transducer(THREAT, "threat"),
            ),
        )
        states, self._table = [grammar.start], []
        for state in states:
            transitions = [grammar.step(state, Word(kind)) for kind in KINDS]
            states += dict.fromkeys(
                next_state
                for next_state, _, _ in transitions
                if next_state not in states
            )
            self._table.append(
                [
                    (states.index(next_state), [*map(EVENTS.index, events)])
                    for next_state, _, events in transitions
                ]
            )

    def events(self, kinds: Iterable[int]) -> list[int]:
        """Return the events of one clause as indices into ``EVENTS``, given the kinds of its words."""
        state, event_indices = 0, []
        for kind in (*kinds, END):
            state, events = self._table[state][kind]
            event_indices += events
        return event_indices
