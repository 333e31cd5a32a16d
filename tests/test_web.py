"""Test the HTTP helpers against a mocked network. All URLs and tokens are fake."""

import io
from urllib.error import HTTPError

import pytest

from cutline.sources import web

URL = "https://scores.example/page"


@pytest.fixture
def network(monkeypatch):
    """Provide a function that queues mock responses and returns the list of recorded requests."""

    def mock_responses(*responses):
        requests = []

        def fake_urlopen(request, timeout):
            response = responses[len(requests)]
            requests.append(request)
            if isinstance(response, int):
                raise HTTPError(URL, response, "made up", None, None)
            return io.BytesIO(response)

        monkeypatch.setattr(web, "urlopen", fake_urlopen)
        monkeypatch.setattr(web, "_PAUSES_SECONDS", (0, 0))
        return requests

    return mock_responses


def test_transient_failure_is_retried(network):
    network(503, 429, b"page")
    assert web.http_get(URL) == b"page"


@pytest.mark.parametrize(("status", "n_tries"), [(404, 1), (500, 3)])
def test_persistent_failure_is_raised(network, status, n_tries):
    requests = network(*[status] * 5)
    with pytest.raises(HTTPError):
        web.http_get(URL)
    assert len(requests) == n_tries


def test_rejects_file_url():
    with pytest.raises(ValueError, match="not a web address"):
        web.http_get("file:///made/up")


def test_scoring_request_posts_json_with_bearer_token(network):
    requests = network(b"[1]")
    assert web.http_score(URL, '{"data": [0]}', "not-a-secret") == "[1]"
    assert (requests[0].get_method(), requests[0].data) == ("POST", b'{"data": [0]}')
    assert requests[0].get_header("Authorization") == "Bearer not-a-secret"
