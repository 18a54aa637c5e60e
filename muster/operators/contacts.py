"""Storing the chat ids of members whose phone contact was verified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.operators.lookups import contact_checks, verify_contacts
from muster.operators.members import _apply_last_values, apply_links


def confirm_contacts(bot_updates: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(update_id, user_id, telegram_id, outcome) of each verified contact, and the users table after them.

    A chat id goes to the first member who confirms it, unless another one holds it
    already, and stays taken even if that member moves on to another chat.
    """
    asked = verify_contacts(bot_updates, users).where("outcome = 'VERIFIED'").select(
        "update_id", "user_id", F.col("tg_user_id").alias("telegram_id")
    )
    holders = users.where("telegram_id IS NOT NULL").groupBy("telegram_id").agg(
        F.min("id").alias("_low"), F.max("id").alias("_high")
    )
    held = (F.col("_low") != F.col("user_id")) | (F.col("_high") != F.col("user_id"))
    asked = asked.join(holders, "telegram_id", "left").withColumn("_held", F.coalesce(held, F.lit(False)))
    owners = asked.where("NOT _held").groupBy("telegram_id").agg(
        F.min(F.struct("update_id", "user_id"))["user_id"].alias("_owner")
    )
    taken = F.col("_held") | (F.col("_owner") != F.col("user_id"))
    outcomes = asked.join(owners, "telegram_id", "left").select(
        "update_id", "user_id", "telegram_id", F.when(taken, "CONFLICT").otherwise("UPDATED").alias("outcome")
    )
    updated = outcomes.where("outcome = 'UPDATED'").select(
        F.col("update_id").alias("seq"), F.col("user_id").alias("target_id"), "telegram_id"
    )
    return outcomes, _apply_last_values(users, updated, ["telegram_id"])


def link_verified(bot_updates: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link the chat id and the phone of each verified contact to its account, as account-link requests do."""
    links = contact_checks(bot_updates, users).where("outcome = 'VERIFIED'").select(
        F.col("update_id").alias("seq"), F.col("user_id").alias("target_id"), F.lit(True).alias("_ok"),
        F.lit(None).cast("string").alias("telegram"), F.col("tg_user_id").alias("telegram_id"), F.col("phone").alias("phone_number"),
    )
    return apply_links(links, users)
