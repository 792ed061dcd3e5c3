SELECT * FROM flows WHERE gas_day BETWEEN DATE '2014-01-01' AND DATE '2018-05-31'
