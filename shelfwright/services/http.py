"""HTTP clients for the label model and the marking service."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

# Query parameter names that the model expects for the question text and subject.
TEXT_PARAMETER = "soru_metni"
SUBJECT_PARAMETER = "ders_id"


@dataclass(frozen=True)
class ConnectionConfig:
    """Connection settings for a service: authentication headers and a socket timeout."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 10.0
    opener: Callable = urlopen

    def send(
        self,
        method: str,
        url: str,
        body: str | None = None,
        headers: Mapping[str, str] | None = None,
    ) -> tuple[int, str]:
        """Send a request and return its status and body, even for HTTP errors. Only transport errors raise."""
        data = None if body is None else body.encode("utf-8")
        request = Request(url, data, dict(headers or {}), method=method)
        for name, value in self.headers.items():
            # Credentials must not be forwarded to another host on a redirect.
            request.add_unredirected_header(name, value)
        try:
            response = self.opener(request, timeout=self.timeout)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class HttpModel:
    """Client that queries the label model with a GET request."""

    address: str
    connection: ConnectionConfig = field(default_factory=ConnectionConfig)

    def __call__(self, subject_id: int, question_text: str) -> tuple[int, str]:
        query = urlencode(
            {TEXT_PARAMETER: question_text, SUBJECT_PARAMETER: subject_id}
        )
        return self.connection.send("GET", f"{self.address}?{query}")


@dataclass(frozen=True)
class HttpMarkingService:
    """Client that posts a JSON payload to the marking service.

    A retried task repeats its calls. The idempotency key lets the service deduplicate them.
    """

    connection: ConnectionConfig = field(default_factory=ConnectionConfig)

    def __call__(
        self, url: str, payload: str, call_key: str, retry_no: int
    ) -> tuple[int, str]:
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": f"{call_key}/{retry_no}",
        }
        return self.connection.send("POST", url, payload, headers)
