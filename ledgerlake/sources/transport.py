"""JSON-RPC transports used inside Spark tasks.

``HttpTransport`` posts to a node with the standard library.
``RecordedTransport`` answers from a folder of recorded responses, one file
per request, named by the SHA-256 of the request's canonical JSON; it lets
the fetch sources run without a network and replay a past run exactly.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import urllib.error
import urllib.request

from pyspark import cloudpickle

# Code of this module runs in Python workers; ship it with the job so the
# package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def request_key(payload) -> str:
    """Canonical name of a request: SHA-256 of its sorted, compact JSON."""
    text = json.dumps(payload, sort_keys=True, separators=(",", ":"))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


class HttpTransport:
    def __init__(self, url: str, timeout: float = 60.0):
        self.url = url
        self.timeout = timeout

    def post(self, payload) -> tuple[int | None, str]:
        """(HTTP status or None on a transport error, response text)."""
        data = json.dumps(payload).encode("utf-8")
        req = urllib.request.Request(self.url, data=data, headers={"Content-Type": "application/json"})
        return self._send(req)

    def get(self, url: str, headers: dict | None = None) -> tuple[int | None, str]:
        return self._send(urllib.request.Request(url, headers=headers or {}))

    def _send(self, req) -> tuple[int | None, str]:
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError) as e:
            return None, f"{type(e).__name__}: {e}"


class RecordedTransport:
    """Responses from ``folder/<request_key>.json``: {"status": int|null, "body": str}.

    The folder is read by the tasks, so on a cluster it must be on a file
    system every executor can read."""

    def __init__(self, folder: str):
        self.folder = folder

    def post(self, payload) -> tuple[int | None, str]:
        path = os.path.join(self.folder, request_key(payload) + ".json")
        if not os.path.exists(path):
            return None, "no recorded response"
        with open(path, encoding="utf-8") as f:
            rec = json.load(f)
        return rec.get("status"), rec.get("body", "")

    def get(self, url: str, headers: dict | None = None) -> tuple[int | None, str]:
        return self.post(url)


def record(folder: str, payload, status: int | None, body: str) -> None:
    """Store one response for :class:`RecordedTransport`."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, request_key(payload) + ".json"), "w", encoding="utf-8") as f:
        json.dump({"status": status, "body": body}, f)


def make_transport(options: dict):
    if options.get("recorded"):
        return RecordedTransport(options["recorded"])
    if options.get("url") or options.get("url_template"):
        return HttpTransport(options.get("url", ""), float(options.get("timeout", "60")))
    raise ValueError("set option 'url' (a node endpoint) or 'recorded' (a folder of responses)")
