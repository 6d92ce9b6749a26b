-- One lemma per form.
SELECT form, min(lemma) AS lemma FROM lemmas GROUP BY form
