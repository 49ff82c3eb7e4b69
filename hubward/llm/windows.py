"""Best-fit bin packing of one task's documents, with a bounded number of open context windows."""

import bisect
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter

ID_BYTES = 4
_SIZE_KEY = attrgetter("size")


@dataclass(frozen=True)
class Piece:
    """A slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes | memoryview

    @property
    def size(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        """Split into a copy of up to ``size`` leading ids and a view of the remainder."""
        view = memoryview(self.ids)
        head = Piece(
            self.doc_id, self.doc_tokens, self.start, bytes(view[: size * ID_BYTES])
        )
        remainder = Piece(
            self.doc_id, self.doc_tokens, self.start + size, view[size * ID_BYTES :]
        )
        return head, remainder


@dataclass
class Window:
    sequence_id: int
    pieces: list[Piece] = field(default_factory=list)
    size: int = 0
    is_leftover: bool = False

    def fill(self, piece: Piece, capacity: int) -> Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        head, remainder = piece.cut(capacity - self.size)
        self.pieces.append(head)
        self.size += head.size
        return remainder

    def take_last(self) -> Piece:
        self.size -= self.pieces[-1].size
        return self.pieces.pop()


@dataclass(frozen=True)
class Packer:
    capacity: int
    open_windows: int
    max_padding: int

    def pack(
        self, documents: Iterable[Piece], sequence_ids: Iterator[int]
    ) -> Iterator[Window]:
        """Yield windows as they close, then flush the rest, marking underfilled ones as leftovers."""
        active_windows: list[Window] = []
        for piece in documents:
            while piece.size >= self.capacity:
                window = Window(next(sequence_ids))
                piece = window.fill(piece, self.capacity)
                yield window
            if not piece.size:
                continue
            n_candidates = bisect.bisect_right(
                active_windows, self.capacity - piece.size, key=_SIZE_KEY
            )
            if not n_candidates and len(active_windows) == self.open_windows:
                fullest = active_windows.pop()
                if not self._is_full_enough(fullest):
                    piece = fullest.fill(piece, self.capacity)
                yield fullest
            window = (
                active_windows.pop(n_candidates - 1)
                if n_candidates
                else Window(next(sequence_ids))
            )
            window.fill(piece, self.capacity)
            bisect.insort(active_windows, window, key=_SIZE_KEY)
        for window in active_windows:
            window.is_leftover = not self._is_full_enough(window)
            yield window

    def merge(self, leftovers: Iterable[Window]) -> Iterator[Window]:
        """Merge the smallest windows into the largest until at most one remains underfilled."""
        queue = deque(sorted(leftovers, key=attrgetter("size", "sequence_id")))
        while queue:
            fullest = queue.pop()
            while queue and not self._is_full_enough(fullest):
                remainder = fullest.fill(queue[0].take_last(), self.capacity)
                if remainder.size:
                    queue[0].fill(remainder, self.capacity)
                elif not queue[0].size:
                    queue.popleft()
            yield fullest

    def _is_full_enough(self, window: Window) -> bool:
        return self.capacity - window.size <= self.max_padding
