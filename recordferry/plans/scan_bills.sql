-- The printed-bill export, amount column renamed.
SELECT src_ord, AccountNumber, AccountName, Type, AmountDue AS amount_due FROM bill_print
