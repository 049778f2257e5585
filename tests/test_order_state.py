"""One order's state machine, stepped by hand. The orders are made up."""

from types import SimpleNamespace

from scenecat.streaming.orders import OrderTracker

TIMER_VALUES = SimpleNamespace(getCurrentProcessingTimeInMs=lambda: 1_000)


class FakeOrderState:
    """Stands in for the state and timers that Spark keeps for one key."""

    def __init__(self, *awaited):
        self.stored, self.timers = None, []
        self.follower = OrderTracker(pause_seconds=30, max_failures=3)
        self.follower.init(
            SimpleNamespace(getValueState=lambda *_: self, registerTimer=self.wake)
        )
        self.hear(*((0, "awaited", number) for number in awaited))

    def get(self):
        return self.stored

    def update(self, stored):
        self.stored = stored

    def clear(self):
        self.stored = None

    def wake(self, at):
        self.timers.append((at - 1_000) // 1_000)

    def hear(self, *events):
        def event(poll, kind, download_id=None, seen_micros=0, error=None):
            return SimpleNamespace(**locals(), label="download-LC08")

        signals = self.follower.handleInputRows(
            (1,), (event(*each) for each in events), TIMER_VALUES
        )
        return [
            (each.poll, each.kind, each.download_id or each.error) for each in signals
        ]


def make_failure_event(poll):
    return poll, "answer", None, 0, "down"


def test_each_ticket_is_passed_on_once_unless_an_earlier_one_turns_up():
    order = FakeOrderState(1, 2)
    first_poll = (1, "answer"), (1, "ticket", 1, 50)
    assert order.hear(*first_poll) == [(1, "ticket", 1)]
    assert order.hear(*first_poll) == []
    assert order.hear((2, "answer"), (2, "ticket", 1, 60)) == []
    assert [
        due.poll for due in order.follower.handleExpiredTimer((1,), TIMER_VALUES, None)
    ] == [3]
    assert order.hear((5, "answer"), (4, "ticket", 2, 70), (3, "ticket", 1, 40)) == [
        (3, "ticket", 1),
        (4, "ticket", 2),
        (4, "complete", None),
    ]
    assert (order.timers, order.stored) == ([30] * 3, None)


def test_failures_in_a_row_back_off_and_then_end_the_order():
    order = FakeOrderState(1)
    for event in (
        make_failure_event(1),
        make_failure_event(2),
        (3, "answer"),
        make_failure_event(4),
        make_failure_event(5),
    ):
        assert order.hear(event) == []
    assert order.hear(make_failure_event(6)) == [(6, "given_up", "down")]
    assert order.timers == [30, 60, 120, 30, 60, 120]


def test_a_poll_that_nobody_answers_is_not_counted():
    assert FakeOrderState(1).hear((1, "silence")) == [(0, "given_up", None)]
