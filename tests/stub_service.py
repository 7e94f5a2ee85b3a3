"""A stub transport adapter for ``requests``. No port is opened, and the token is a dummy value."""

import io
import json
import sys
import time
from pathlib import Path
from urllib.parse import quote

import requests
from pyspark import cloudpickle
from urllib3 import HTTPResponse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE_URL = "https://source.example"
TOKEN = "made-up-secret-123"
OPTIONS = {"base_url": BASE_URL, "token": TOKEN}


class StubService(requests.adapters.BaseAdapter):
    """Serves responses from files and logs requests to a file, so that tests and Spark tasks share the same state."""

    def __init__(self, folder, delay=0):
        super().__init__()
        self.folder, self.delay = Path(folder), delay

    def __reduce__(self):
        return StubService, (self.folder, self.delay)

    def serve(self, path, body, status=200, headers=None):
        body = body if isinstance(body, bytes) else json.dumps(body).encode()
        self._store(self._file(f"{BASE_URL}/api/{path}"), body, status, headers)

    def fail_first(self, path, status, body=b"", headers=None):
        """Queue a one-time response. Queued responses are served in FIFO order before the default response."""
        self._store(
            self._file(f"{BASE_URL}/api/{path}.once-{time.time_ns()}"),
            body,
            status,
            headers,
        )

    def serve_table(self, name, columns, payload, **metadata):
        path = f"tables/{quote(name, safe='')}"
        self.serve(
            f"{path}/schema",
            {"columns": [dict(zip(("name", "type", "nullable"), c)) for c in columns]},
        )
        self.serve(f"{path}/metadata", metadata)
        self.serve(f"{path}/read", payload)

    def serve_listing(self, *names):
        self.serve(
            "tables",
            {
                "tables": [
                    {"table": name, "ingestion_type": "snapshot"} for name in names
                ]
            },
        )

    def requests(self):
        log = self.folder / "requests.log"
        return (
            [json.loads(line) for line in log.read_text().splitlines()]
            if log.exists()
            else []
        )

    def session(self):
        session = requests.Session()
        session.mount("https://", self)
        return session

    def send(self, request, timeout=None, verify=True, **_):
        log_entry = dict(
            url=request.url,
            timeout=timeout,
            verify=bool(verify),
            began=time.time(),
            **request.headers,
        )
        time.sleep(self.delay)
        with open(self.folder / "requests.log", "a") as log:
            log.write(json.dumps(log_entry | {"ended": time.time()}) + "\n")
        default_file = self._file(request.url)
        response_file = min(
            self.folder.glob(f"{default_file.name}.once-*"), default=default_file
        )
        can_serve = (
            response_file.exists()
            and request.headers.get("Authorization") == f"Bearer {TOKEN}"
        )
        header_line, _, body = (
            response_file.read_bytes() if can_serve else b"[404, null]\n"
        ).partition(b"\n")
        status, headers = json.loads(header_line)
        if response_file != default_file:
            response_file.unlink()
        if status is None:
            raise requests.ConnectionError(
                f"the line is down for {request.headers['Authorization']}"
            )
        response = requests.Response()
        response.status_code, response.url, response.request = (
            status,
            request.url,
            request,
        )
        response.headers.update(headers or {})
        response.raw = HTTPResponse(
            io.BytesIO(body),
            headers,
            status,
            preload_content=False,
            decode_content=False,
        )
        return response

    def close(self):
        pass

    def _store(self, response_file, body, status, headers):
        temp_file = self.folder / "draft"
        temp_file.write_bytes(json.dumps([status, headers]).encode() + b"\n" + body)
        temp_file.replace(response_file)

    def _file(self, url):
        return self.folder / quote(url, safe="")
