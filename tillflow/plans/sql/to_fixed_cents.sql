-- VAT at 14% and 15% rounded half away from zero after scaling in double.
SELECT invoice_number, nett,
       trunc(nett * 0.14::DOUBLE * 100.0::DOUBLE + 0.5::DOUBLE * sign(nett * 0.14::DOUBLE)) / 100.0::DOUBLE AS vat_14,
       trunc(nett * 0.15::DOUBLE * 100.0::DOUBLE + 0.5::DOUBLE * sign(nett * 0.15::DOUBLE)) / 100.0::DOUBLE AS vat_15
FROM pos_baskets
