"""Audit labels, codes and per-institution policy configuration."""

import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import date
from enum import StrEnum

from rollbook.schema import IDENTITY_KEY

# Jobs never read the system clock. Queries over a data directory default to this run date.
DEFAULT_RUN_DATE = date(2025, 12, 2)

# Values that reviewers enter in the lookup columns. The rules only recognise exact matches.
YES = "Yes"
NO = "No"
GRADUATED = "ALUM"
YEAR_NOT_APPLICABLE = "N/A"
YEAR_UNKNOWN = "Unknown"

# Matches an alumni email up to the institution's domain: two names, then a programme letter and a
# class year, as in ada.byrne.wg19@biz.example.edu.
_ALUMNI_EMAIL_PATTERN = r"[A-Za-z]+\.[A-Za-z]+\.w[A-Za-z][0-9]{2}@[A-Za-z]*\.*"


class Label(StrEnum):
    """Patron categories, in the order that label correction evaluates them."""

    ALUMNI = "Alumni"
    STAFF = "Staff"
    FACULTY = "Faculty/PhD"
    STUDENT = "Student"


class Keyword(StrEnum):
    """Keywords that label correction searches for in a record's notes."""

    STAFF = "Staff"
    FACULTY = "Faculty"
    PHD = "PhD"


class Code(StrEnum):
    """Base class for the codes that jobs log on a record."""

    @property
    def column(self) -> str:
        """Name of the temporary boolean column that marks rows the code applies to."""
        return f"_{self.lower()}"


class Flag(Code):
    """Warnings raised at intake, in the order in which they are logged."""

    ALUMNI_EMAIL = "ALUMNI_EMAIL"
    REPEATED_NAME = "REPEATED_NAME"
    KNOWN_NAME = "KNOWN_NAME"
    REPEATED_EMAIL = "REPEATED_EMAIL"
    KNOWN_EMAIL = "KNOWN_EMAIL"


class Action(Code):
    """Actions recommended by an assessment, in the order in which they are logged."""

    SEND_FOLLOWUP = "SEND_FOLLOWUP"
    CHANGE_TO_ALUMNI = "CHANGE_TO_ALUMNI"
    CHANGE_TO_STAFF = "CHANGE_TO_STAFF"
    CHANGE_TO_FACULTY = "CHANGE_TO_FACULTY"
    CHANGE_TO_STUDENT = "CHANGE_TO_STUDENT"
    UNASSIGN_LICENSES = "UNASSIGN_LICENSES"
    CREATE_ACCOUNT = "CREATE_ACCOUNT"
    PICK_ACCOUNT = "PICK_ACCOUNT"
    ASSIGN_LICENSES = "ASSIGN_LICENSES"
    ASSIGN_IF_KEPT = "ASSIGN_IF_KEPT"


class Draft(Code):
    """Messages that an assessment drafts for the patron."""

    REMINDER = "REMINDER"
    READY = "READY"
    WHICH_ACCOUNT = "WHICH_ACCOUNT"


class Profile(StrEnum):
    """Rule set versions.

    The legacy rules use the same tag for all files, drop only exact duplicate rows, treat
    `in_backend` as an account count, and do not assign dates or sequence numbers to records.
    """

    CURRENT = "current"
    LEGACY = "legacy"


# Template that identifies the patron in each warning under the current rules.
_WARNING_SUBJECTS = {
    Flag.REPEATED_NAME: "{first_name} {last_name}",
    Flag.KNOWN_NAME: "{first_name} {last_name}",
    Flag.REPEATED_EMAIL: "{email_local}",
    Flag.KNOWN_EMAIL: "{email_local}",
}


@dataclass(frozen=True)
class Policy:
    """Audit configuration for an institution.

    Attributes:
        profile: Rule set version to apply.
        identity: String columns that form the sign-up deduplication key under the current rules.
        alumni_domain: Email domain in which alumni-style addresses are flagged.
        alumni_pattern: Java regular expression that matches a full alumni email address.
            Overrides the default pattern for `alumni_domain`.
        labels: Overrides for the text that the rules match and write for each `Label`.
        note_keywords: Accepted spellings of each `Keyword` in a record's notes.
        followup_days: Number of days a patron has to choose which account to keep.
        wording: Overrides for each code's log template, with `{column}` placeholders. Reports
            search the logs for codes, so each template must include its code.
    """

    profile: Profile = Profile.CURRENT
    identity: tuple[str, ...] = IDENTITY_KEY
    alumni_domain: str = "example.edu"
    followup_days: int = 7
    wording: Mapping[str, str] = field(default_factory=dict)
    alumni_pattern: str | None = None
    labels: Mapping[str, str] = field(default_factory=dict)
    note_keywords: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.profile not in list(Profile):
            raise ValueError(f"unknown profile {self.profile!r}")
        if not self.identity:
            raise ValueError("the identity needs at least one column")
        if unknown := set(self.wording) - {*Flag, *Action, *Draft}:
            raise ValueError(f"wording given for unknown codes: {sorted(unknown)}")
        if unknown := (set(self.labels) - set(Label)) | (
            set(self.note_keywords) - set(Keyword)
        ):
            raise ValueError(f"unknown labels or keywords: {sorted(unknown)}")
        if len(set(map(self.label, Label))) < len(Label):
            raise ValueError("each label needs a text of its own")
        if any(
            isinstance(terms, str) or not all(terms)
            for terms in self.note_keywords.values()
        ):
            raise ValueError("each keyword needs a list of texts that are not empty")

    @classmethod
    def from_toml(cls, text: str) -> "Policy":
        """Parse a policy from a TOML document, using defaults for omitted settings."""
        settings = tomllib.loads(text)
        if unknown := settings.keys() - {setting.name for setting in fields(cls)}:
            raise ValueError(f"unknown policy settings: {sorted(unknown)}")
        return cls(
            **settings | {"identity": tuple(settings.get("identity", IDENTITY_KEY))}
        )

    @property
    def legacy(self) -> bool:
        return self.profile == Profile.LEGACY

    @property
    def alumni_address(self) -> str:
        """Regular expression that matches a full alumni email address."""
        return self.alumni_pattern or _ALUMNI_EMAIL_PATTERN + re.escape(
            self.alumni_domain
        )

    def label(self, label: Label) -> str:
        return self.labels.get(label, label.value)

    def spellings(self, keyword: Keyword) -> Sequence[str]:
        return self.note_keywords.get(keyword, [keyword.value])

    def template(self, code: Code) -> str:
        """Return the template used to write `code` to the ledger."""
        if code in self.wording:
            return self.wording[code]
        if code in _WARNING_SUBJECTS:
            subject = "" if self.legacy else f"{_WARNING_SUBJECTS[code]}, "
            return f"{code}({subject}{{batch_id}}); "
        if code is Draft.WHICH_ACCOUNT:
            return f"{code}({{email}})"
        return code.value if isinstance(code, Draft) else f"{code}; "


CURRENT = Policy()
LEGACY = Policy(profile=Profile.LEGACY)
# Accepts hyphenated names, nested subdomains and alternate keyword spellings in reviewer notes.
LENIENT_POLICY = Policy(
    alumni_pattern=(
        r"[A-Za-z-]+\.[A-Za-z-]+\.[wW][A-Za-z][0-9]{2}@([A-Za-z]+\.(?!edu\z))*+example\.edu"
    ),
    labels={Label.FACULTY: "Researcher"},
    note_keywords={
        Keyword.STAFF: ("Staff", "staff"),
        Keyword.FACULTY: ("Faculty", "faculty"),
        Keyword.PHD: ("PhD", "Ph.D."),
    },
)
