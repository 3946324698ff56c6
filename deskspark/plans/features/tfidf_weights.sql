SELECT row_no, term, weight FROM {{term_weights}}
