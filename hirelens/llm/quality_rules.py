"""Line-first cleaning: judge every line, remove those that fail, and reject the
documents that lose too much of their text.

Everything is built-in column expressions over one row at a time, so there is no
shuffle and no Python on the workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: A finished sentence: its end mark, then closing quotes or brackets at most.
SENTENCE_END = r"""[.!?:;…。！？；：।؟۔][\s"'”’»)\]]*$"""
#: Menus and breadcrumb trails: short items between separators.
NAVIGATION = r"(?:[|»›•·][^|»›•·]{0,40}){3}"
#: Wording of page furniture in English, French, German and Spanish.
FURNITURE = [
    r"all rights reserved|cookies? (?:policy|settings)|accept (?:all )?cookies|privacy policy"
    r"|terms of (?:use|service)|enable javascript|click here|read more|sign (?:in|up)|log ?in"
    r"|subscribe (?:now|to our)|share (?:this|on)|powered by",
    r"tous droits réservés|accepter (?:tous )?les cookies|politique de (?:confidentialité|cookies)"
    r"|conditions (?:générales )?d['’]utilisation|mentions légales|cliquez ici|lire la suite"
    r"|se connecter|s['’](?:inscrire|abonner)",
    r"alle rechte vorbehalten|(?:alle )?cookies akzeptieren|cookie-einstellungen|datenschutzerklärung"
    r"|nutzungsbedingungen|impressum|hier klicken|weiterlesen|jetzt (?:anmelden|registrieren|abonnieren)",
    r"todos los derechos reservados|aceptar (?:todas )?las cookies|política de (?:privacidad|cookies)"
    r"|(?:términos|condiciones) de uso|aviso legal|haga clic aquí|leer más|iniciar sesión|suscríbete",
]
BOILERPLATE = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(FURNITURE)})(?!\p{{L}})"
#: Such wording makes a line page furniture from this share of its characters on.
FURNITURE_SHARE = 1 / 8


def symbols(text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))


def is_furniture(line: Column) -> Column:
    """True where the wording of page furniture makes up much of a line. A long paragraph
    that merely mentions a privacy policy is none."""
    other = F.length(F.regexp_replace(line, BOILERPLATE, ""))
    return line.rlike(BOILERPLATE) & (F.length(line) - other >= FURNITURE_SHARE * F.length(line))


def line_fails(line: Column) -> Column:
    """True for a line that ends in the middle of a sentence, has a symbol for every
    ten words or more, or reads as a menu or page furniture. Blank lines pass."""
    return (F.trim(line) != "") & (
        ~line.rlike(SENTENCE_END) | (10 * symbols(line) > F.size(F.split(line, " ")))
        | line.rlike(NAVIGATION) | is_furniture(line))


def repeated_words(words: Column, hashes: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    ``hashes`` has the 64-bit hash of each window in order. Most texts repeat
    none, which the count of distinct hashes tells; only the others are sorted
    to find the windows' places.
    """
    places = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

    def covered(found: Column) -> Column:
        twice = F.filter(found, lambda x, i: (
            F.get(found, i + 1)["h"].eqNullSafe(x["h"])
            | F.when(i > 0, F.get(found, i - 1)["h"] == x["h"]).otherwise(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    # transform() over a one-element array sorts once and names the result.
    slow = F.get(F.transform(F.array(F.sort_array(places)), covered), F.lit(0))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(slow)


def judge(docs: DataFrame, text: str = "text", min_words: int = 50,
          max_repeated: float = 0.5, max_loss: float = 0.5) -> DataFrame:
    """``docs`` with the measures, the cleaned text and the verdict of each document.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long),
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in repeated three-word windows), ``clean_text``
    (the lines that pass), ``loss`` (share of visible characters in removed
    lines) and ``kept`` (not ``base_failed``, and ``loss`` at most ``max_loss``).

    A NULL or empty text has no words and fails. Repeated rows are each judged
    alike. Other columns stay; one that is called like an added column is replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "clean_text", "loss", "kept"]
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(whole, F.lit(SPACES))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(
        F.split(bare, r"[\x20\x09-\x0D]+"))
    rows = docs.select(*rest, words.alias("_words"), F.split(whole, "\n").alias("_lines"))
    visible = lambda lines: F.filter(lines, lambda x: F.btrim(x, F.lit(SPACES)) != "")
    size = F.size("_words")
    window = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(3)])
    rows = rows.select(
        *rest, "_words", "_lines", visible(F.col("_lines")).alias("_visible"),
        F.when(size >= 3, F.transform(F.sequence(F.lit(0), size - 3), window))
        .otherwise(F.array().cast("array<bigint>")).alias("_windows"),
        F.filter("_lines", lambda x: ~line_fails(x)).alias("_clean"))
    count_chars = lambda lines: F.length(F.regexp_replace(
        F.array_join(lines, ""), r"[\x20\x09-\x0D]+", ""))
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        symbols(F.array_join("_words", "")).cast("long").alias("n_symbols"),
        (F.size("_visible") - F.size(F.array_distinct("_visible"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words"), F.col("_windows")).cast("long").alias("n_repeat_words"),
        F.array_join("_clean", "\n").alias("clean_text"), count_chars("_clean").alias("_left"))
    # inline() makes a border that a later filter on the verdict isn't moved across. Without it
    # Spark would put the filter first and split the text anew for every word.
    rows = rows.select(*rest, F.inline(F.array(measures)))
    failed = ((F.col("n_words") < min_words)
              | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    loss = F.when(F.col("word_chars") > 0, 1 - F.col("_left") / F.col("word_chars")).otherwise(0.0)
    return (rows.withColumns({"base_failed": failed, "loss": loss})
            .withColumn("kept", ~F.col("base_failed") & (F.col("loss") <= max_loss))
            .select(*rest, *added))
