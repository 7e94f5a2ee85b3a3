import json
from datetime import timedelta

from tests import odd_tables
from tests.helpers import to_arrow_stream
from tests.stub_service import BASE_URL, TOKEN

ID_COLUMN = {"name": "Id", "type": "integer", "nullable": False}


class ResponseRecorder:
    """Writes runs for a single synthetic connection to a directory of response tables."""

    def __init__(self, folder):
        self.folder, self.n_requests = folder, 0
        odd_tables.write(
            folder,
            {
                "source_connections": [
                    dict(connection_id=1, base_url=BASE_URL, token=TOKEN)
                ]
            },
        )

    def run(self, day_offset, payloads, columns=(ID_COLUMN,), status=200):
        self.n_requests += 1
        run = dict(
            run_id=self.n_requests,
            connection_id=1,
            requested_at=odd_tables.START + timedelta(days=day_offset),
        )
        listing = dict(
            run,
            http_status=200,
            body=json.dumps({"tables": [{"table": name} for name in payloads]}),
        )
        log = {
            "listing_responses": [listing],
            "schema_responses": [],
            "metadata_responses": [],
            "read_responses": [],
        }
        for name, payload in payloads.items():
            self.n_requests += 1
            fetch = dict(
                run, fetch_id=self.n_requests, table_name=name, http_status=200
            )
            body = (
                to_arrow_stream({"Id": payload})
                if isinstance(payload, list)
                else payload
            )
            log["schema_responses"].append(
                dict(fetch, body=json.dumps({"columns": list(columns)}))
            )
            log["metadata_responses"].append(
                dict(fetch, body='{"primary_keys": ["Id"]}')
            )
            log["read_responses"].append(
                dict(fetch, body=body, http_status=status, elapsed_ms=1)
            )
        return odd_tables.write(self.folder, log)
