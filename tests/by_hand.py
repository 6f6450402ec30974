"""Pure-Python reference implementations of sessionization and navigation paths."""

from itertools import groupby


def hit_order(hit):
    client, timestamp, _, url = hit
    return client, timestamp, url is not None, (url or "").encode()


def sessions(hits, gap=900):
    """Return the ordered hits of each session, keyed by client and session number."""
    hits_by_session = {}
    for client, client_hits in groupby(
        sorted(hits, key=hit_order), key=lambda hit: hit[0]
    ):
        session_number, prev_ts = 0, None
        for hit in client_hits:
            if prev_ts is None or hit[2] - prev_ts >= gap:
                session_number += 1
            prev_ts = hit[2]
            hits_by_session.setdefault((client, session_number), []).append(hit)
    return hits_by_session


def trail(session_hits):
    """Return the URL and start time of each page view, collapsing consecutive duplicate URLs."""
    pages = [
        hit for hit in session_hits if hit[3] is not None and not hit[3].endswith(".js")
    ]
    return [
        (url, next(group)[2]) for url, group in groupby(pages, key=lambda hit: hit[3])
    ]
