"""Member, identity and cleaning jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muster.operators import cleaning as C
from muster.operators import contacts
from muster.operators import lookups as K
from muster.operators import members as M
from muster.plans.output import stored
from muster.sources.tables import Tables


def clean_phones(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_phones(Tables(spark, folder).users)


def clean_phones_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_phones_lenient(Tables(spark, folder).bot_updates)


def check_handles(spark: SparkSession, folder: str) -> DataFrame:
    return C.check_handles(Tables(spark, folder).users)


def clean_handles(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_handles(Tables(spark, folder).bot_updates)


def parse_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return C.parse_schedule(Tables(spark, folder).requests)


def required_field_errors(spark: SparkSession, folder: str) -> DataFrame:
    return C.required_field_errors(Tables(spark, folder).requests)


def authorize_patches(spark: SparkSession, folder: str) -> DataFrame:
    return C.authorize_patches(Tables(spark, folder).requests)


def lookup_by_id(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return K.lookup_by_id(t.requests, t.users, t.club_events, t.achievements, t.news)


def lookup_by_phone(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return K.lookup_by_phone(t.requests, t.users)


def lookup_by_handle(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return K.lookup_by_handle(t.requests, t.users)


def lookup_by_chat_id(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return K.lookup_by_chat_id(t.bot_updates, t.users)


def phone_exists(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return K.phone_exists(t.requests, t.users)


def resolve_identity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return K.resolve_identity(t.requests, t.users)


def verify_contacts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Outcome of every contact check; verified chat ids and phones are linked to their accounts."""
    t = Tables(spark, folder)
    return stored(K.verify_contacts(t.bot_updates, t.users), out, users=contacts.link_verified(t.bot_updates, t.users)[1])


def duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return M.duplicate_accounts(Tables(spark, folder).users)


def create_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, created = M.create_users(t.requests, t.users)
    return stored(outcomes, out, users=t.users.unionByName(created))


def patch_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, users = M.patch_users(t.requests, t.users)
    return stored(outcomes, out, users=users)


def link_accounts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    outcomes, users = M.link_accounts(t.requests, t.users)
    return stored(outcomes, out, users=users)


def delete_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    names = ["users", "club_events", "user_events", "user_achievements", "news", "notifications"]
    outcomes, users = M.delete_users(t.requests, {n: getattr(t, n) for n in names})
    return stored(outcomes, out, users=users)
