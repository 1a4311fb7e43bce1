"""Tests that aggregation passes avoid delayed TCP ACKs between Spark and its Python workers."""

import socket

import numpy as np

from foldcast.models import passes
from foldcast.session import ship_package

ON_LINUX = hasattr(socket, "TCP_QUICKACK")


def test_task_sets_tcp_nodelay_on_worker_socket(spark):
    def check_nodelay_and_sum(numbers):
        open_sockets = [sock for sock in passes._connections() if sock.fileno() >= 0]
        nodelay_flags = [
            sock.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY)
            for sock in open_sockets
        ]
        yield "sums", np.array([any(nodelay_flags), sum(numbers)])

    ship_package(spark)
    assert passes.add_up(
        spark.sparkContext.parallelize(range(10), 3), check_nodelay_and_sum
    )["sums"].tolist() == [3 * ON_LINUX, 45]


def test_each_task_sets_tcp_quickack_before_reading_and_ignores_setsockopt_errors(
    monkeypatch,
):
    events = []

    class FailingSocket:
        def setsockopt(self, level, option, value):
            events.append(option)
            raise OSError("This refusal is made up for the test.")

    monkeypatch.setattr(passes, "_connections", lambda: [FailingSocket()])
    monkeypatch.setattr(passes, "_freeze_modules", lambda: None)
    for _ in range(2):
        passes._aggregate_partition(
            lambda blocks: events.append("read") or [], iter([])
        )
    assert events == ([socket.TCP_QUICKACK, "read"] if ON_LINUX else ["read"]) * 2
